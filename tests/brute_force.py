"""Plain-Python model of the importer, one job at a time, for checking the Spark jobs.

It follows the stated rules literally: parse each file line by line, route each job,
then apply jobs to dict-of-list tables in arrival order. It is slow and only meant
for the small test tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

QUALITY_IMAGE = "cr.example.net/tasks/qualcheck"
SUFFIX = "quality_report.tsv"
INT_COLS = [
    "Translation_Table_Used",
    "Contig_N50",
    "Genome_Size",
    "Total_Coding_Sequences",
    "Total_Contigs",
    "Max_Contig_Length",
]
FLOAT_COLS = ["Completeness", "Contamination", "Coding_Density", "Average_Gene_Length", "GC_Content"]
STR_COLS = ["Name", "Completeness_Model_Used", "Additional_Notes"]
SCHEMA = [
    "Name",
    "cts_job_id",
    "Completeness",
    "Contamination",
    "Completeness_Model_Used",
    "Translation_Table_Used",
    "Coding_Density",
    "Contig_N50",
    "Average_Gene_Length",
    "Genome_Size",
    "GC_Content",
    "Total_Coding_Sequences",
    "Total_Contigs",
    "Max_Contig_Length",
    "Additional_Notes",
]
REPORT_COLS = [c for c in SCHEMA if c != "cts_job_id"]
VALID = re.compile(r"[A-Za-z0-9_]+\.[A-Za-z0-9_]+")


def load(folder: str) -> dict[str, list[dict]]:
    """Each table as a list of row dicts (NULL stays None, NaN stays NaN)."""
    names = ["job_events", "report_lines", "genome_quality", "importers", "digest_overrides"]
    return {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names}


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def to_int(text):
    if text is None:
        return None
    t = text.strip("".join(chr(i) for i in range(0x21)))
    m = re.fullmatch(r"([+-]?)(\d*)(\.\d*)?", t)
    if not m or (m.group(2) == "" and (m.group(3) or "") in ("", ".")):
        return None
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -(2**31) <= v <= 2**31 - 1 else None


def to_float(text):
    if text is None:
        return None
    t = text.strip("".join(chr(i) for i in range(0x21)))
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        with np.errstate(over="ignore"):
            return float(np.float32(float(t)))
    w = t.lower()
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", w):
        if "nan" in w:
            return float("nan")
        return float("-inf") if w.startswith("-") else float("inf")
    return None


def unwrap(cell):
    if cell == "":
        return None
    if len(cell) >= 2 and cell[0] == '"' and cell[-1] == '"':
        return cell[1:-1].replace('""', '"')
    return cell


class Model:
    def __init__(self, folder: str):
        t = load(folder)
        seen = {}
        for e in t["job_events"]:
            seen.setdefault(e["delivery_id"], e)
        self.deliveries = sorted(seen.values(), key=lambda e: (e["received_at"], e["delivery_id"]))
        self.lines = defaultdict(list)
        for r in t["report_lines"]:
            self.lines[r["file"]].append((r["line_no"], r["text"]))
        for f in self.lines:
            self.lines[f].sort()
        self.current = t["genome_quality"]
        self.importers = t["importers"]
        ov = {}
        for o in t["digest_overrides"]:
            ov.setdefault((o["image"], o["image_digest"]), o)
        self.overrides = list(ov.values())
        self._jobs()

    def _jobs(self):
        last = {}
        for d in self.deliveries:
            last[d["id"]] = d  # sorted ascending, so the last one wins
        self.last = last
        by_image = defaultdict(list)
        for s in self.importers:
            by_image[s["image"]].append(s)
        ov = {(o["image"], o["image_digest"]): o for o in self.overrides}
        self.route = {}
        for jid, d in last.items():
            specs = by_image.get(d["image"], [])
            status = "routed" if len(specs) == 1 else ("unrouted" if not specs else "ambiguous")
            meta = None
            if status == "routed":
                meta = dict(specs[0]["importer_meta"] or [])
                o = ov.get((d["image"], d["image_digest"]))
                if o is not None:
                    meta.update(dict(o["importer_meta"] or []))
            dt = meta.get("deltatable") if meta else None
            prefix = d["namespace_prefix"]
            table = prefix + dt if prefix and dt else None
            self.route[jid] = dict(
                status=status,
                importer=specs[0]["name"] if status == "routed" else None,
                table=table,
                valid=bool(table and VALID.fullmatch(table)),
            )
        # selected files over all deliveries of quality jobs
        self.selected = defaultdict(set)
        for d in self.deliveries:
            if d["image"] != QUALITY_IMAGE:
                continue
            self.selected[d["id"]]
            for o in d["outputs"] or []:
                if o["file"].endswith(SUFFIX):
                    self.selected[d["id"]].add(o["file"])
        self.file_job = {}
        for jid in sorted(self.selected):
            for f in self.selected[jid]:
                self.file_job.setdefault(f, jid)

    def parse(self, file):
        lines = self.lines.get(file, [])
        if not lines:
            return None, []
        header = lines[0][1].split("\t")
        rows = []
        for no, text in lines[1:]:
            if all(c <= " " for c in text):
                continue
            cells = text.split("\t")
            row = {"file": file, "line_no": no}
            for c in REPORT_COLS:
                if c in header:
                    i = header.index(c)
                    row[c] = unwrap(cells[i]) if i < len(cells) else None
                else:
                    row[c] = None
            rows.append(row)
        return header, rows

    def missing(self, jid):
        out = []
        for f in sorted(self.selected[jid]):
            header, _ = self.parse(f)
            for c in REPORT_COLS:
                if header is None or c not in header:
                    out.append((f, c))
        return out

    def loadable(self):
        jobs = []
        for jid, r in self.route.items():
            if r["status"] != "routed" or r["importer"] != "qualcheck":
                continue
            if not self.selected.get(jid):
                continue
            if not r["valid"] or self.missing(jid):
                continue
            jobs.append(jid)
        jobs.sort(key=lambda j: (self.last[j]["received_at"], self.last[j]["delivery_id"]))
        return jobs

    def source(self, jid):
        rows = []
        for f in sorted(self.selected[jid]):
            if self.file_job.get(f) != jid:
                continue
            _, parsed = self.parse(f)
            for p in parsed:
                r = {"Name": p["Name"], "cts_job_id": jid}
                for c in FLOAT_COLS:
                    r[c] = to_float(p[c])
                for c in INT_COLS:
                    r[c] = to_int(p[c])
                r["Completeness_Model_Used"] = p["Completeness_Model_Used"]
                r["Additional_Notes"] = p["Additional_Notes"]
                r["file"], r["line_no"] = p["file"], p["line_no"]
                rows.append(r)
        return rows

    def tables(self, empty=False):
        t = defaultdict(list)
        if not empty:
            for r in self.current:
                t[r["table_name"]].append({c: r[c] for c in SCHEMA})
        return t

    def apply(self, tables, table, src, key=("Name",), update=True):
        """Apply one job's rows to one table; returns 'applied' or 'conflict'."""
        rows = tables[table]

        def k(r):
            vals = tuple(r[c] for c in key)
            return None if any(v is None for v in vals) else vals

        src_by_key = defaultdict(list)
        for s in src:
            if k(s) is not None:
                src_by_key[k(s)].append(s)
        present = defaultdict(int)
        for r in rows:
            if k(r) is not None:
                present[k(r)] += 1
        if not update:
            for s in src:
                if k(s) is None or present.get(k(s), 0) == 0:
                    rows.append({c: s[c] for c in SCHEMA})
            return "applied"
        for kk, ss in src_by_key.items():
            if present.get(kk, 0) and len(ss) >= 2:
                return "conflict"
        out = []
        for r in rows:
            kk = k(r)
            if kk is not None and kk in src_by_key:
                out.append({c: src_by_key[kk][0][c] for c in SCHEMA})
            else:
                out.append(r)
        for s in src:
            if k(s) is None or present.get(k(s), 0) == 0:
                out.append({c: s[c] for c in SCHEMA})
        tables[table] = out
        return "applied"

    def dedup(self, rows):
        best = {}
        nulls = []
        for r in rows:
            if r["Name"] is None:
                nulls.append(r)
            elif r["Name"] not in best or (r["file"], r["line_no"]) > (best[r["Name"]]["file"], best[r["Name"]]["line_no"]):
                best[r["Name"]] = r
        return list(best.values()) + nulls

    def import_once(self, empty=False, key=("Name",), update=True, dedup=False):
        tables = self.tables(empty)
        status = {}
        for jid in self.loadable():
            src = self.source(jid)
            if dedup:
                src = self.dedup(src)
            status[jid] = self.apply(tables, self.route[jid]["table"], src, key, update)
        return tables, status

    def replay(self):
        tables = self.tables()
        ok = set(self.loadable())
        for d in self.deliveries:
            jid = d["id"]
            if jid in ok:
                self.apply(tables, self.route[jid]["table"], self.source(jid))
        return tables


def table_rows(tables) -> list[tuple]:
    return [(t, *(r[c] for c in SCHEMA)) for t, rs in tables.items() for r in rs]


def norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", repr(float(np.float32(v))))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with floats compared at 32-bit precision, as a multiset."""
    return sorted(tuple(norm(v) for v in r) for r in rows)

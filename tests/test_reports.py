"""Checks, reports and single merges against the plain-Python model, value by value."""

from collections import Counter, defaultdict

import pytest

import brute_force as bf
from reportflow import queries

COLS = queries.TABLE_COLUMNS
TYPED = {**dict.fromkeys(bf.INT_COLS, bf.to_int), **dict.fromkeys(bf.FLOAT_COLS, bf.to_float)}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def model(folder):
    return bf.Model(folder)


def stamped(m):
    """(job, row as text) of all quality reports."""
    return [(j, r) for j in m.selected for f in m.selected[j] if m.file_job[f] == j for r in m.parse(f)[1]]


def deliveries(m):
    return Counter(d["id"] for d in m.deliveries)


def batch(m):
    """By table, the rows of each name's latest job; rows without a name all stay."""
    latest, rows = {}, [(m.route[j]["table"], n, r) for n, j in enumerate(m.loadable()) for r in m.source(j)]
    for t, n, r in rows:
        latest[t, r["Name"]] = max(n, latest.get((t, r["Name"]), n))
    out = defaultdict(list)
    for t, n, r in rows:
        if r["Name"] is None or latest[t, r["Name"]] == n:
            out[t].append(r)
    return out


def batch_merged(m, source, **how):
    tables = m.tables()
    for t, rows in source.items():
        m.apply(tables, t, rows, **how)
    return bf.table_rows(tables)


def all_sources(m):
    out = defaultdict(list)
    for j in m.loadable():
        out[m.route[j]["table"]] += m.source(j)
    return out


def duplicate_names(m):
    files = defaultdict(list)
    for j, r in stamped(m):
        files[j, r["Name"]].append(r["file"])
    return [(j, n, len(f), len(set(f))) for (j, n), f in files.items() if n is not None and len(f) > 1]


def frequent(m):
    names = Counter(r["Name"] for _, r in stamped(m))
    return [(n, c) for n, c in names.items() if n is not None and c > 0.01 * names.total()]


def skipped(m):
    names = defaultdict(set)
    for j, r in stamped(m):
        names[j].add(r["Name"])
    return [(j, n := m.last[j]["input_file_count"], k := len(names[j] - {None}), n - k) for j, f in m.selected.items() if f]


def lost(m):
    return [(r["file"], r["line_no"], c, j, r[c]) for j, r in stamped(m) for c, cast in TYPED.items() if r[c] is not None and cast(r[c]) is None]


def merge_conflicts(m):
    held, new = Counter((r["table_name"], r["Name"]) for r in m.current), defaultdict(list)
    for t, rows in batch(m).items():
        for r in rows:
            new[t, r["Name"]].append(r["cts_job_id"])
    return [(*k, held[k], len(v), len(set(v))) for k, v in new.items() if k[1] is not None and k in held and len(v) > 1]


def reconciled(m):
    tables, status = m.import_once()
    now = Counter(r["cts_job_id"] for rows in tables.values() for r in rows)
    return [(j, m.route[j]["table"], len(m.source(j)), now[j] if s == "applied" else 0, s.replace("applied", "loaded")) for j, s in status.items()]


def lineage(m):
    names = defaultdict(list)
    for t, rows in m.import_once()[0].items():
        for r in rows:
            names[t, r["cts_job_id"]].append(r["Name"])
    return [(*k, len(v), len(set(v) - {None}), k[1] in m.last) for k, v in names.items()]


def largest_job(m):
    size = Counter(j for j, _ in stamped(m))
    job = min(m.loadable(), key=lambda j: (-size[j], j))
    tables, table = m.tables(), m.route[job]["table"]
    m.apply(tables, table, m.source(job))
    return bf.table_rows({table: tables[table]})


def headers(m):
    found = []
    for f in {f for files in m.selected.values() for f in files}:
        header = m.parse(f)[0]
        if header and header != bf.REPORT_COLS:
            order = [c for c in header if c in bf.REPORT_COLS]
            found.append((f, "\t".join(header), "missing" if set(bf.REPORT_COLS) - set(header) else "reordered" if order != bf.REPORT_COLS else "extra"))
    return found


def destinations(m):
    tables = {j: r["table"] for j, r in m.route.items()}
    return [(j, m.last[j]["image"], t, t.split(".")[0] if t and "." in t else None, m.route[j]["valid"]) for j, t in tables.items()]


def missing_fields(m):
    fields = ["id", "outputs", "namespace_prefix", "image", "image_digest", "input_file_count", "output_file_count", "completion_time"]
    return [(d["delivery_id"], d["id"], c, f"{c} is required") for d in m.deliveries for c in fields if not d[c]]


CASES = {
    "scan_table": (COLS, lambda m: bf.table_rows(m.tables())),
    "overwrite_table": (COLS, lambda m: [r for r in bf.table_rows(m.tables()) if r[1] is not None]),
    "null_name_rows": (["file", "line_no", "cts_job_id", "deliveries"], lambda m: [(r["file"], r["line_no"], j, deliveries(m)[j]) for j, r in stamped(m) if r["Name"] is None]),
    "duplicate_names_in_jobs": (["cts_job_id", "Name", "rows", "files"], duplicate_names),
    "frequent_names": (["Name", "rows"], frequent),
    "skipped_inputs": (["id", "input_file_count", "reported", "skipped"], skipped),
    "lost_cast_values": (["file", "line_no", "column", "cts_job_id", "raw"], lost),
    "batch_last_job_per_key": (COLS, lambda m: bf.table_rows(batch(m))),
    "merge_upsert": (COLS, lambda m: batch_merged(m, batch(m))),
    "merge_insert_only": (COLS, lambda m: batch_merged(m, batch(m), update=False)),
    "merge_keep_history": (COLS, lambda m: batch_merged(m, all_sources(m), key=("Name", "cts_job_id"))),
    "merge_conflicts": (["table_name", "Name", "target_rows", "source_rows", "jobs"], merge_conflicts),
    "reconcile_loaded_rows": (["id", "table_name", "source_rows", "rows_now", "status"], reconciled),
    "lineage_summary": (["table_name", "cts_job_id", "rows", "names", "loaded_now"], lineage),
    "import_one_job": (COLS, largest_job),
    "header_mismatch_files": (["file", "header", "kind"], headers),
    "resolve_target_table": (["id", "image", "table_name", "namespace", "valid"], destinations),
    "check_required": (["delivery_id", "id", "column", "message"], missing_fields),
}


@pytest.mark.parametrize("name", CASES)
def test_values(spark, folder, model, name):
    columns, want = CASES[name]
    found = getattr(queries, name)(spark, folder).select(*columns).collect()
    want = Counter(bf.canonical(want(model)))
    assert Counter(bf.canonical([tuple(r) for r in found])) == want and want

"""Merges under any condition, and importers declared in a registry, against plain loops."""

import csv
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from reportflow import queries
from reportflow.operators.conditions import Condition, Overlap, conflicts, insert_in_order, merge_in_order, merge_under
from reportflow.plans.declared import DeclaredRun

random.seed(8)
COLUMNS = ["g", "a", "b"]
SCHEMA = "table_name string, g string, a int, b int"
PLACE = random.choices([None, 0, 3, 5, 40, 300, 301, 5000, -7, 2**31 - 1, -(2**31)], k=60)
TOUCHING = Condition("old.g = new.g and old.a <= new.b and old.b >= new.a", "old", "new", Overlap(("a", "b"), ("a", "b")))
CONDITIONS = {
    "null-safe and range": (Condition("target.g <=> source.g and source.a >= target.a"), lambda t, s: t[1] == s[1] and None not in (t[2], s[2]) and s[2] >= t[2]),
    "intervals": (TOUCHING, lambda t, s: None not in (t[1], s[1], *t[2:], *s[2:]) and t[1] == s[1] and t[2] <= s[3] and t[3] >= s[2]),
}


def made_up(n, tables="xyz"):
    return [(random.choice(tables), random.choice(["g", "h", None]), random.choice(PLACE), random.choice(PLACE)) for _ in range(n)]


def merged(tables, source, match, update):
    """One merge in plain Python; says which tables were refused."""
    out, refused = [], set()
    for name in {r[0] for r in [*tables, *source]}:
        t, s = [r for r in tables if r[0] == name], [r for r in source if r[0] == name]
        found = [[x for x in s if match(r, x)] for r in t]
        if update and any(len(f) > 1 for f in found):
            refused.add(name)
            out += t
            continue
        out += [f[0] if update and f else r for r, f in zip(t, found)]
        out += [x for x in s if not any(match(r, x) for r in t)]
    return out, refused


@pytest.mark.parametrize("name", CONDITIONS)
def test_merges_equal_loops_over_pairs(spark, tmp_path, name):
    condition, match = CONDITIONS[name]
    target, source = made_up(40, "vwxyz"), made_up(12, "vwxyz")
    t, s = (spark.createDataFrame(r, SCHEMA) for r in (target, source))
    for update in (True, False):
        out = merge_under(s, t, COLUMNS, condition, f"{tmp_path}/{update}", update)
        rows, refused = merged(target, source, match, update)
        assert Counter(map(tuple, out.rows.collect())) == Counter(rows) and {r[0] for r in out.refused.collect()} == refused
    want = Counter((*r, n) for r in target if (n := sum(match(r, x) for x in source if x[0] == r[0])) > 1)
    assert Counter(map(tuple, conflicts(s, t, condition, f"{tmp_path}/c").collect())) == want
    plan = s.sparkSession._jvm.PythonSQLUtils.explainString(out.rows._jdf.queryExecution(), "simple")
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_jobs_in_order_equal_one_by_one(spark, tmp_path):
    _, match = CONDITIONS["intervals"]
    target, jobs = made_up(6), {n: made_up(9) for n in range(7)}
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame([(*r, n) for n, rows in jobs.items() for r in rows], f"{SCHEMA}, _seq int")
    now = target
    for rows in jobs.values():
        now = merged(now, rows, match, False)[0]
    assert Counter(map(tuple, insert_in_order(s, t, COLUMNS, TOUCHING, f"{tmp_path}/i").collect())) + Counter(target) == Counter(now)
    now, refused, few = target, set(), {n: rows for n, rows in jobs.items() if n < 3}
    for n, rows in few.items():
        now, names = merged(now, rows, match, True)
        refused |= {(name, n) for name in names}
    rows, left = merge_in_order(s.where("_seq < 3"), t, COLUMNS, TOUCHING, f"{tmp_path}/u")
    assert Counter(map(tuple, rows.collect())) == Counter(now) and {tuple(r) for r in left.collect()} == refused


def test_blank_conditions_and_names_are_refused():
    for wrong in (("", "t", "s"), ("t.a = s.a", " ", "s"), ("t.a = s.a", "t", "")):
        with pytest.raises(ValueError, match="is required"):
            Condition(*wrong)


def declared_jobs(folder):
    """Jobs in order with importer entry, destination and cast rows, read line by line."""
    read = lambda t: pq.read_table(f"{folder}/{t}.parquet").to_pylist()
    lines = defaultdict(dict)
    for r in read("report_lines") + read("task_report_lines"):
        lines[r["file"]][r["line_no"]] = r["text"]
    specs = {(r["image"], r["image_digest"]): (r["name"], dict(r["importer_meta"])) for r in read("importer_specs")}
    last, files = {}, defaultdict(set)
    for e in sorted(read("job_events"), key=lambda e: (e["received_at"], e["delivery_id"])):
        last[e["id"]] = e
        files[e["id"]] |= {o["file"] for o in e["outputs"]}
    for e in sorted(last.values(), key=lambda e: (e["received_at"], e["delivery_id"])):
        name, meta = specs.get((e["image"], e["image_digest"])) or specs.get((e["image"], "*")) or (None, None)
        if not name:
            continue
        kinds = dict(c.split() for c in meta["schema"].split(", "))
        table, rows = (e["namespace_prefix"] or "") and e["namespace_prefix"] + meta["deltatable"], []
        reports = [f for f in files[e["id"]] if f.endswith(meta["file_suffix"]) and f in lines]
        fits = bool(reports) and bool(bf.VALID.fullmatch(table))
        for f in reports:
            tab = meta["separator"] == "\t"
            cells = lambda x: [bf.unwrap(c) for c in x.split("\t")] if tab else [c or None for c in next(csv.reader([x]))]
            header = lines[f][1].split(meta["separator"])
            fits &= all(c in header for c in kinds if c != "cts_job_id")
            for n, text in lines[f].items():
                if fits and n > 1 and (any(c > " " for c in text) if tab else text):
                    row = dict(zip(reversed(header), reversed((cells(text) + [None] * len(header))[: len(header)])))
                    cast = {"STRING": str, "INT": bf.to_int, "FLOAT": bf.to_float}
                    rows.append({c: e["id"] if c == "cts_job_id" else None if row[c] is None else cast[k](row[c]) for c, k in kinds.items()})
        if fits:
            yield name, meta, table, rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_declared_importers(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    tables, features = defaultdict(list), defaultdict(list)
    for r in pq.read_table(f"{folder}/genome_quality.parquet").to_pylist():
        tables[r["table_name"]].append({k: v for k, v in r.items() if k != "table_name"})
    for name, meta, table, rows in declared_jobs(folder):
        parts = [p.split("target.")[1].split() for p in meta["merge_condition"].split(" AND ")]

        def key(r):
            values = tuple((c, r[c]) for c, *_ in parts)
            return None if any(v is None and safe == "=" for (_, v), (_, safe, _) in zip(values, parts)) else values

        held, new = Counter(key(r) for r in tables[table]), defaultdict(list)
        for r in rows:
            new[key(r)].append(r)
        added = [r for r in rows if key(r) is None or key(r) not in held]
        if meta["update"] == "false":
            tables[table] += added
        elif not any(k is not None and k in held and len(v) > 1 for k, v in new.items()):
            tables[table] = [new[key(r)][0] if key(r) is not None and key(r) in new else r for r in tables[table]] + added
        if name == "annotate":
            def free(r, old):
                ends = [(o["start_pos"], o["end_pos"]) for o in old if o["genome"] == r["genome"] is not None]
                return None in (r["start_pos"], r["end_pos"]) or not any(None not in (a, b) and a <= r["end_pos"] and b >= r["start_pos"] for a, b in ends)

            features[table] += [r for r in rows if free(r, list(features[table]))]
    found = queries.import_declared_reports(spark, folder)
    assert found.columns == queries.TABLE_COLUMNS + queries.TASK_COLUMNS
    lower = lambda r: {k.lower(): v for k, v in r.items()}
    flat = lambda d, columns: Counter(bf.canonical([(t, *(lower(r).get(c.lower()) for c in columns[1:])) for t, rows in d.items() for r in rows]))
    assert Counter(bf.canonical([tuple(r) for r in found.collect()])) == flat(tables, found.columns)
    found = queries.import_features_by_position(spark, folder)
    assert Counter(bf.canonical([tuple(r) for r in found.collect()])) == flat(features, found.columns)


def test_tables_with_other_columns_are_named(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    run = DeclaredRun(read("job_events"), read("task_report_lines"), read("importer_specs"), "other_", only="annotate")
    table = run.outcomes.where("reason is null").first()["table_name"]
    with pytest.raises(ValueError, match="annotate have other columns: .*feature_id"):
        run.run(spark.createDataFrame([(table, "g")], "table_name string, genome string").withColumn("cts_job_id", F.lit("j")))

"""Merge semantics on small tables built here, including NULL and repeated keys."""

import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reportflow.operators import compare
from reportflow.operators.compare import diff_tables, in_ranges, ranked_rows
from reportflow.operators.merge import merge_on_completeness, merge_tables
from reportflow.operators.sequence import SEQ, UNIT, UNIT_JOB, apply_units
from reportflow.plans.imports import ImportRun, merge_once_per_job, only_columns
from reportflow.plans.inputs import Inputs
from reportflow.plans.outcomes import quarantine_import
from reportflow.spec import EVENT_SCHEMA, QUALITY_SPEC, table_schema

COLS = ["Name", "v"]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "table_name string, Name string, v int")


def _rows(df):
    return Counter(tuple(r) for r in df.select("table_name", *COLS).collect())


def test_upsert_replaces_whole_rows_and_keeps_null_keys(spark, tmp_path):
    target = _frame(spark, [("t", "a", 1), ("t", "d", 2), ("t", "d", 3), ("t", None, 4), ("t", "z", 5)])
    source = _frame(spark, [("t", "a", 10), ("t", "d", 20), ("t", None, 40), ("t", "n", 50), ("t", "n", 51)])
    out = merge_tables(source, target, COLS, ["Name"], str(tmp_path / "m1"))
    assert _rows(out.rows) == Counter(
        [("t", "a", 10), ("t", "d", 20), ("t", "d", 20), ("t", "n", 50), ("t", "n", 51), ("t", "z", 5),
         ("t", None, 4), ("t", None, 40)]
    )
    again = merge_tables(source, out.rows, COLS, ["Name"], str(tmp_path / "m2"))
    assert _rows(again.rows) == _rows(out.rows)
    assert again.units.where("applied").count() == 0


def test_upsert_stores_no_whole_rows(spark, tmp_path):
    source = _frame(spark, [("t", f"{i}", i) for i in range(50)]).withColumn("note", F.expr("array_join(transform(sequence(1, 500), i -> uuid()), '')"))
    source.write.parquet(str(tmp_path / "source"))
    source = spark.read.parquet(str(tmp_path / "source"))
    target = source.where("v < 10").unionByName(source.where("v = 3"))
    out = merge_tables(source, target, [*COLS, "note"], ["Name"], str(tmp_path / "m"))
    assert _rows(out.rows) == _rows(source) + Counter([("t", "3", 3)])
    size = {d: sum(f.stat().st_size for f in (tmp_path / d).rglob("*.parquet")) for d in ("source", "m")}
    assert size["m"] < size["source"] / 10


def test_insert_only(spark, tmp_path):
    target = _frame(spark, [("t", "a", 1), ("t", "d", 2), ("t", "d", 3), ("t", None, 4), ("t", "z", 5)])
    source = _frame(spark, [("t", "a", 10), ("t", "d", 20), ("t", None, 40), ("t", "n", 50), ("t", "n", 51)])
    out = merge_tables(source, target, COLS, ["Name"], str(tmp_path / "m"), update=False)
    assert _rows(out.rows) == _rows(target) + Counter([("t", "n", 50), ("t", "n", 51), ("t", None, 40)])


def test_ordered_units_reject_repeated_present_keys(spark, tmp_path):
    # Job j1 inserts k twice; j2 repeats k while k is present, so it is rejected;
    # j3 then replaces both copies of k.
    target = _frame(spark, [("t", "x", 0)])
    src = spark.createDataFrame(
        [("t", "j1", "k", 1), ("t", "j1", "k", 2), ("t", "j2", "k", 3), ("t", "j2", "k", 4), ("t", "j2", "y", 5),
         ("t", "j3", "k", 6)],
        "table_name string, _unit_job string, Name string, v int",
    )
    units = spark.createDataFrame(
        [("t", "j1", "j1", 1), ("t", "j2", "j2", 2), ("t", "j3", "j3", 3)],
        "table_name string, _unit string, _unit_job string, o int",
    ).select("table_name", UNIT, UNIT_JOB, F.struct("o").alias(SEQ))
    out = apply_units(src, target, units, ["Name"], COLS, str(tmp_path / "seq"))
    assert _rows(out.rows) == Counter([("t", "x", 0), ("t", "k", 6), ("t", "k", 6)])
    status = {r[UNIT]: r["applied"] for r in out.units.collect()}
    assert status == {"j1": True, "j2": False, "j3": True}


def _condition_brute(target, source):
    tables = {}
    for r in target:
        tables.setdefault(r[0], {"t": [], "s": []})["t"].append(r)
    for r in source:
        tables.setdefault(r[0], {"t": [], "s": []})["s"].append(r)

    def ok(x):
        return x is not None and x == x

    out = []
    for name, ts in tables.items():
        t, s = ts["t"], ts["s"]

        def match(a, b):
            return a[1] == b[1] and ok(a[2]) and ok(b[2]) and b[2] >= a[2]

        if any(sum(match(a, b) for b in s) >= 2 for a in t):
            out += t
            continue
        for a in t:
            m = [b for b in s if match(a, b)]
            out.append(m[0] if m else a)
        out += [b for b in s if not any(match(a, b) for a in t)]
    return Counter(out)


def test_merge_on_completeness_matches_pairwise_rule(spark):
    nan = float("nan")
    target = [("t1", "a", 0.5), ("t1", "a", 0.9), ("t1", None, 0.1), ("t1", "b", nan), ("t2", "c", 0.5),
              ("t2", "c", 0.4), ("t3", "e", None)]
    source = [("t1", "a", 0.7), ("t1", None, 0.2), ("t1", "b", 0.3), ("t1", "new", 0.1), ("t2", "c", 0.6),
              ("t2", "c", 0.8), ("t3", "e", 1.0), ("t4", "f", 0.2)]
    schema = "table_name string, Name string, Completeness double"
    out = merge_on_completeness(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema),
                                ["Name", "Completeness"])
    got = Counter(tuple(r) for r in out.collect())
    want = _condition_brute(target, source)
    assert _nan_safe(got) == _nan_safe(want)


def _nan_safe(c):
    return Counter({tuple("nan" if isinstance(x, float) and x != x else x for x in k): n for k, n in c.items()})


def test_diff_tables_tolerance_and_nan(spark):
    schema = "table_name string, Name string, x float"
    left = spark.createDataFrame([("t", "a", 1.0), ("t", "b", float("nan")), ("t", "c", float("inf")),
                                  ("t", None, 2.0), ("t", "l", 1.0)], schema)
    right = spark.createDataFrame([("t", "a", 1.0000005), ("t", "b", float("nan")), ("t", "c", 1.0),
                                   ("t", None, 2.0), ("t", "r", 1.0)], schema)
    got = {(r["Name"], r["status"]) for r in diff_tables(left, right).collect()}
    assert got == {("b", "different"), ("c", "different"), ("l", "left_only"), ("r", "right_only")}


def test_only_keys_with_several_rows_are_ranked(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(compare, "ranked_rows", lambda rows, *a: ranked.append({r.Name for r in rows.collect()}) or ranked_rows(rows, *a))
    left = _frame(spark, [("t", "one", 1), ("t", "two", 1), ("t", "two", 2), ("t", None, 1), ("t", None, 2), ("t", "more", 1)])
    right = _frame(spark, [("t", "one", 2), ("t", "two", 2), ("t", "two", 1), ("t", None, 1), ("t", None, 3), ("t", "more", 1), ("t", "more", 1)])
    found = {tuple(r) for r in diff_tables(left, right).collect()}
    assert found == {("t", "one", "different", 1, 1), ("t", None, "different", 2, 2), ("t", "more", "different", 1, 2)}
    assert ranked == [{"two", None}] * 2


@pytest.fixture
def uncoalesced(spark):
    """Small partitions stay apart, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_rows_of_one_key_are_ranked_over_many_tasks(spark, uncoalesced):
    # Most rows have no name, and a third of those are equal.
    rows = spark.range(30_000).selectExpr(
        "'t' as table_name", "if(id % 10 = 0, concat('g', id % 70), null) as Name", "if(id % 3 = 0, 7, id * 7919 % 30000) as size"
    )
    ranked = ranked_rows(rows.repartition(6), ["table_name", "Name"], ["size"], "place").toPandas()
    for _, group in ranked.groupby("Name", dropna=False):
        group = group.sort_values("place")
        assert list(group.place) == list(range(1, len(group) + 1)) and group["size"].is_monotonic_increasing
    shares = in_ranges(rows.where("Name is null and size = 7"), ["table_name", "Name", "size"]).groupBy("_range").count().toPandas()
    assert len(shares) == 8 and shares["count"].max() < 3 * shares["count"].mean()
    assert diff_tables(rows, rows.repartition(5)).isEmpty()
    changed = rows.withColumn("size", F.expr("if(Name is null and size = 7919, 7920, size)"))
    assert [(r.Name, r.status) for r in diff_tables(rows, changed).collect()] == [(None, "different")]


# Genome names and values below are made up for these tests.
def _small_inputs(spark):
    cells = {c: "1" for c in QUALITY_SPEC.report_columns}
    rows = [{**cells, "Name": "g1"}, {**cells, "Name": "g2", "Genome_Size": "many"}]
    text = ["\t".join(QUALITY_SPEC.report_columns), *("\t".join(r.values()) for r in rows)]
    file = "out/quality_report.tsv"
    event = dict(delivery_id=1, id="j1", image=QUALITY_SPEC.image, image_digest="d", namespace_prefix="u_a__", outputs=[dict(file=file)], received_at=datetime(2026, 3, 1))
    registry = [("qualcheck", "m", QUALITY_SPEC.image, {"deltatable": "auto.q"})]
    outputs = EVENT_SCHEMA["outputs"].dataType.elementType.names
    event["outputs"] = [{n: o.get(n) for n in outputs} for o in event["outputs"]]
    return Inputs(
        spark,
        spark.createDataFrame([{n: event.get(n) for n in EVENT_SCHEMA.names}], EVENT_SCHEMA),
        spark.createDataFrame([(file, i, t) for i, t in enumerate(text, 1)], "file string, line_no int, text string"),
        spark.createDataFrame([], table_schema(QUALITY_SPEC)),
        spark.createDataFrame(registry, "name string, py_module string, image string, importer_meta map<string,string>"),
        spark.createDataFrame([], "image string, image_digest string, importer_meta map<string,string>, reason string"),
    )


def test_quarantine_reads_reports_once(spark, tmp_path):
    run = ImportRun(_small_inputs(spark), workspace=str(tmp_path / "run"), scope=f"q{uuid.uuid4().hex[:8]}_")
    assert [r["Name"] for r in quarantine_import(run).collect()] == ["g1"]
    (held,) = spark.read.parquet(str(tmp_path / "run/quarantine")).collect()
    assert (held["Name"], held["Genome_Size"], held["cts_job_id"]) == ("g2", "many", "j1")
    assert sorted((v["column"], v["rule"]) for v in held["violations"]) == [("Genome_Size", "cast"), ("Genome_Size", "minimum")]
    assert not (tmp_path / "run/source").exists()


def test_reports_on_imports_store_only_needed_columns(spark, tmp_path):
    run = ImportRun(_small_inputs(spark), workspace=str(tmp_path / "run"), transform=only_columns(QUALITY_SPEC, "Completeness"))
    rows = merge_once_per_job(run).rows
    assert set(run.source.columns) == {"file", "line_no", "table_name", SEQ, UNIT_JOB, "Name", "cts_job_id", "Completeness"}
    assert {(r["Name"], r["Completeness"]) for r in rows.collect()} == {("g1", 1.0), ("g2", 1.0)}

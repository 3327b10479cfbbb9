"""Report files opened by literal path, stored tables that grow, and runs that remember what is done."""

import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from reportflow import queries
from reportflow.plans import outcomes
from reportflow.plans.imports import ImportRun
from reportflow.plans.inputs import Inputs
from reportflow.sources.files import read_report_lines
from reportflow.sources.ledger import Ledger
from reportflow.sources.tables import TableStore
from reportflow.spec import QUALITY_SPEC

ODD_NAMES = ["plain.tsv", "a b.tsv", "50%25+.tsv", "x[1].tsv", "{a,b}*.tsv", "_hidden.tsv", ".dot.tsv", "q?.tsv", "é.tsv", "back\\slash.tsv", "_a=b.tsv"]


def bag(df):
    return Counter(bf.canonical([tuple(r) for r in df.select(*queries.TABLE_COLUMNS).collect()]))


def test_files_with_odd_names_and_large_ones(spark, tmp_path):
    want = {}
    for i, name in enumerate([*ODD_NAMES, "empty.tsv", "large.tsv"]):
        lines = [] if name == "empty.tsv" else [f"{name} {n}" for n in range(3000 if name == "large.tsv" else 3)]
        os.makedirs(tmp_path / f"bucket[{i % 2}]", exist_ok=True)
        (tmp_path / f"bucket[{i % 2}]" / name).write_text("".join(f"{x}\n" for x in lines), encoding="utf-8")
        want |= {(f"bucket[{i % 2}]/{name}", n): x for n, x in enumerate(lines, 1)}
    (tmp_path / "bucket[0]" / "x1.tsv").write_text("not listed\n")
    files = spark.createDataFrame([(f,) for f in sorted({f for f, _ in want} | {"bucket[1]/empty.tsv"})] * 2, "file string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # the large file is read in parts
        found = read_report_lines(spark, f"{tmp_path}/", files, f"{tmp_path}/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(found) == len(want) and {(r.file, r.line_no): r.text for r in found} == want
    with pytest.raises(Exception, match="gone"):
        read_report_lines(spark, f"{tmp_path}/", spark.createDataFrame([("gone.tsv",)], "file string"), f"{tmp_path}/none")


def test_many_small_files_take_few_tasks(spark, tmp_path):
    os.makedirs(tmp_path / "many")
    for n in range(200):
        (tmp_path / "many" / f"{n}.tsv").write_text(f"line {n}\n")
    files = spark.createDataFrame([(f"many/{n}.tsv",) for n in range(200)], "file string")
    option = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    context, before = spark.sparkContext, spark.conf.get(option)
    context.setJobGroup("many-files", "opening many files")
    try:
        assert read_report_lines(spark, f"{tmp_path}/", files, f"{tmp_path}/work").count() == 200
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("many-files") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 100
    assert spark.conf.get(option) == before


def rows_of(spark, name, genomes):
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in QUALITY_SPEC.schema.fields if f.name != "Name"]
    return spark.createDataFrame([(name, g) for g in genomes], "table_name string, Name string").select("*", *rest)


def test_appending_leaves_old_files_alone(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/t", QUALITY_SPEC.schema, "append_test_")
    store.write(rows_of(spark, "u.genomes", ["g1", "g2"]), ["u.genomes"])
    folder = store.find(["u.genomes"])["u.genomes"].removeprefix("file:")
    old = {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}
    assert store.scan("u.genomes").count() == 2
    assert store.append(rows_of(spark, "u.genomes", ["g3"]).union(rows_of(spark, "v.genomes", ["g4"]))) == ["u.genomes", "v.genomes"]
    assert old.items() <= {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}.items()
    assert sorted(r.Name for r in store.scan("u.genomes").collect()) == ["g1", "g2", "g3"] and store.scan("v.genomes").count() == 1
    broken = rows_of(spark, "u.genomes", ["g5"]).withColumn("Name", F.raise_error(F.lit("broken row")).cast("string"))
    with pytest.raises(Exception, match="broken row"):
        store.append(broken)
    assert store.scan("u.genomes").count() == 3


def test_tables_with_another_schema_are_refused(spark, tmp_path):
    TableStore(spark, f"{tmp_path}/a", QUALITY_SPEC.schema, "schema_test_").ensure(["u.genomes"])
    fields = [f if f.name != "Contig_N50" else type(f)(f.name, f.dataType.__class__.fromDDL("bigint")) for f in QUALITY_SPEC.schema.fields]
    other = TableStore(spark, f"{tmp_path}/b", type(QUALITY_SPEC.schema)(fields[:-1]), "schema_test_")
    with pytest.raises(ValueError, match="Additional_Notes is string, not declared; Contig_N50 is int, not bigint"):
        other.ensure(["u.genomes"])


def test_a_repeated_run_changes_nothing(spark, data_dir, tmp_path, monkeypatch):
    inputs = Inputs.load(spark, f"{data_dir}/sf0.001")
    ledger = Ledger(spark, f"{tmp_path}/ledger")

    def stop(self, pairs, existing):
        raise RuntimeError("stopped before pointing")

    # The first run stops after its commit; the next one finishes it and adds nothing.
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_point", lambda self, pairs, existing, whole=TableStore._point: stop(self, pairs, existing) if any("/v-" in p for _, p in pairs) else whole(self, pairs, existing))
        with pytest.raises(RuntimeError):
            outcomes.import_new_deliveries(inputs, ledger, "ledger_test_")
    run = outcomes.import_new_deliveries(inputs, ledger, "ledger_test_")
    names = [r[0] for r in ImportRun(inputs).loadable.select("table_name").distinct().collect()]
    want = queries.rebuild_from_events(spark, f"{data_dir}/sf0.001")
    assert run.loadable.isEmpty() and bag(run.store.read(names)) == bag(want)
    again = inputs.events.limit(40).withColumn("delivery_id", F.col("delivery_id") + 10**9)
    late = outcomes.import_new_deliveries(replace(inputs, events=inputs.events.union(again)), ledger, "ledger_test_")
    assert late.inputs.events.count() == 40


def test_publishing_sends_no_rows_around_to_pick_tables(spark, data_dir, monkeypatch):
    run, plans = ImportRun(Inputs.load(spark, f"{data_dir}/sf0.001"), scope="plan_test_"), []
    outcome = run.apply(run.job_units(), key=["Name", "cts_job_id"])
    monkeypatch.setattr(TableStore, "write", lambda self, rows, names, commit=None: plans.append(rows) or rows)
    run.publish(outcome)
    plan = plans[0]._jdf.queryExecution().sparkPlan().toString()
    picks = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert picks and all("BroadcastHashJoin" in line for line in picks)

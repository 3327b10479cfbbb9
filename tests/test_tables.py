"""Destination tables in the catalog, and imports that build on each other."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import brute_force as bf
from reportflow import queries
from reportflow.functions.text import clean_cell, split_cells
from reportflow.operators import profile
from reportflow.plans import outcomes
from reportflow.plans.imports import ImportRun, import_once_per_job
from reportflow.plans.inputs import Inputs
from reportflow.sources.tables import TableStore
from reportflow.spec import QUALITY_SPEC
from reportflow.streaming import read_event_stream
from reportflow.streaming.imports import StreamingImport


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def bag(df):
    return Counter(bf.canonical([tuple(r) for r in df.select(*queries.TABLE_COLUMNS).collect()]))


def rows_of(spark, name, genomes):
    rows = [(name, g) for g in genomes]
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in QUALITY_SPEC.schema.fields if f.name != "Name"]
    return spark.createDataFrame(rows, "table_name string, Name string").select("*", *rest)


def test_ensure_leaves_existing_tables_alone(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/a", QUALITY_SPEC.schema, "ensure_test_")
    store.write(rows_of(spark, "u.genomes", ["g1", "g2"]), ["u.genomes"])
    other = TableStore(spark, f"{tmp_path}/b", QUALITY_SPEC.schema, "ensure_test_")
    assert other.ensure(["u.genomes", "v.genomes"]) == ["v.genomes"]
    assert other.ensure(["u.genomes", "v.genomes"]) == []
    assert other.scan("u.genomes").count() == 2 and other.scan("v.genomes").count() == 0
    assert other.read(["u.genomes", "v.genomes", "w.genomes"]).count() == 2


def test_imports_build_on_stored_tables(spark, folder):
    """Two runs over halves of the event log leave what one run leaves, if no job is in both."""
    i = Inputs.load(spark, folder)
    last = i.events.groupBy("id").agg(F.max("received_at").alias("last"))
    middle = last.agg(F.percentile_approx("last", 0.5)).first()[0]
    early = i.events.join(last.where(F.col("last") <= middle), "id", "left_semi")
    late = i.events.join(last.where(F.col("last") > middle), "id", "left_semi")
    runs = [ImportRun(Inputs(spark, e, i.lines, None, i.importers, i.overrides), scope="two_runs_") for e in (early, late)]
    for run in runs:
        import_once_per_job(run)
    names = [r[0] for r in runs[0].loadable.union(runs[1].loadable).select("table_name").distinct().collect()]
    once = ImportRun(i, scope="one_run_")
    assert bag(runs[1].store.read(names)) == bag(import_once_per_job(once, empty_start=True)[0])


def test_only_changed_tables_are_written(spark, folder):
    run = ImportRun(Inputs.load(spark, folder), scope="changed_")
    _, outcome = import_once_per_job(run)
    changed = {r[0] for r in outcome.units.where("applied").select("table_name").distinct().collect()}
    existing = {r[0] for r in run.target().select("table_name").distinct().collect()}
    assert existing - changed and not run.store.find(list(existing - changed))


def test_scheduled_runs(spark, folder):
    """One run over all events is the plain import; runs by month keep every table."""
    i, want = Inputs.load(spark, folder), bag(queries.import_quality_reports(spark, folder))
    assert bag(outcomes.import_on_schedule(i, "yearly_", "year")) == want
    assert {r[0] for r in queries.import_since_last_run(spark, folder).select("table_name").distinct().collect()} >= {k[0][1] for k in want}


def test_retracted_jobs_leave_no_row(spark, folder):
    i = Inputs.load(spark, folder)
    digest = i.events.where("image like '%qualcheck%'").groupBy("image_digest").count().orderBy(F.desc("count")).first()[0]
    jobs = i.events.where(F.col("image_digest") == digest).select(F.col("id").alias("cts_job_id")).distinct()
    rows = outcomes.retract_digest(i, digest, "retracted_")
    assert rows.join(jobs, "cts_job_id").isEmpty() and not queries.import_quality_reports(spark, folder).join(jobs, "cts_job_id").isEmpty()
    assert queries.retract_image_version(spark, folder).count() > 0


def test_quality_meets_taxa_of_the_same_user(spark):
    quality = rows_of(spark, "u.q", ["g1", "g1", "g2", None]).union(rows_of(spark, "v.q", ["g3"]))
    taxa = spark.createDataFrame([("u.t", "g1", "j"), ("u.t", "g3", "j"), ("u.t", None, "j")], "table_name string, genome string, cts_job_id string")
    for name, kind in (("lineage", "string"), ("closest_ref", "string"), ("ani", "float")):
        taxa = taxa.withColumn(name, F.lit(None).cast(kind))
    found = Counter((r.namespace, r.genome, r.taxon_job) for r in outcomes.link_quality_to_taxa(quality, taxa).collect())
    assert found == {("u", "g1", "j"): 2, ("u", "g2", None): 1, ("u", None, None): 1, ("v", "g3", None): 1, ("u", "g3", "j"): 1, ("u", None, "j"): 1}


def test_reports_write_no_table(spark, folder):
    databases = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    for report in (queries.merge_metrics, queries.lineage_summary, queries.stale_overwrites, queries.replay_safety_check):
        report(spark, folder).collect()
    assert {r[0] for r in spark.sql("SHOW DATABASES").collect()} == databases


def test_batches_isolate_one_broken_job_and_let_other_failures_through(spark, folder, monkeypatch):
    run = ImportRun(Inputs.load(spark, folder), scope="broken_")
    broken = run.loadable.orderBy("id").first()["id"]
    apply = ImportRun.apply

    def failing(self, units, **more):
        if units.where(F.col("_unit") == broken).count():
            raise error("a cell of this job")
        return apply(self, units, **more)

    monkeypatch.setattr(ImportRun, "apply", failing)
    error = SparkRuntimeException
    outcomes.import_in_batches(run, "year")
    assert [r["id"] for r in spark.read.parquet(f"{run.workspace}/failed_jobs").collect()] == [broken]
    error = OSError
    with pytest.raises(OSError):
        outcomes.import_in_batches(ImportRun(Inputs.load(spark, folder), scope="broken_"), "year")


def test_each_batch_reads_only_its_own_lines(spark, folder, monkeypatch):
    run = ImportRun(Inputs.load(spark, folder), scope="batches_")
    source_for, read = ImportRun.source_for, []

    def reading(self, jobs, label, lines):
        read.extend((r.file, r.line_no) for r in lines.select("file", "line_no").distinct().collect())
        return source_for(self, jobs, label, lines)

    monkeypatch.setattr(ImportRun, "source_for", reading)
    outcomes.import_in_batches(run)
    assert read and len(read) == len(set(read))
    files = run.selected.join(run.loadable, "id").select("file").distinct()
    assert len(read) == run.inputs.lines.join(files, "file").select("file", "line_no").distinct().count()


def test_quoted_cells_of_any_length(spark):
    long = "x" * 200_000
    line = f'a\rb,"{long}""\r\n,",,"q"'
    cells = spark.createDataFrame([(line,)], "line string").select(F.transform(split_cells(F.col("line"), ",", True), clean_cell).alias("c")).first().c
    assert cells == ["a\rb", f'{long}"\r\n,', None, "q"]


def test_paths_listed_twice_in_one_manifest_only(spark):
    # Made-up deliveries: the first is stored twice, the second names a file twice.
    schema = "delivery_id long, id string, received_at timestamp, outputs array<struct<file string, crc64nvme string>>"
    rows = [(1, "a", None, [("b/x", "c")])] * 2 + [(2, "b", None, [("b/y", "c"), ("b/y", "c")])]
    none = spark.createDataFrame([], "id string, file string")
    found = profile.manifest_path_issues(spark.createDataFrame(rows, schema), none, none.select("file"))
    assert [tuple(r) for r in found.collect()] == [("b", "b/y", "listed_twice")]


def test_days_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = spark.sql("SELECT timestamp '2026-03-02 23:30:00 UTC' AS t").select(outcomes.utc_date("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2026-03-02"


def test_stream_survives_a_stop_in_mid_batch_and_late_copies(spark, folder, tmp_path, monkeypatch):
    i = Inputs.load(spark, folder)
    i.events.coalesce(1).write.parquet(f"{tmp_path}/events")

    def stream():
        return StreamingImport(spark, i.lines, i.importers, i.overrides, i.current.select(*queries.TABLE_COLUMNS), f"{tmp_path}/tables")

    record = ImportRun.record_rejections

    def stop(self, *args):
        raise RuntimeError("stopped in mid-batch")

    monkeypatch.setattr(ImportRun, "record_rejections", stop)
    with pytest.raises(Exception, match="stopped in mid-batch"):
        stream().run_available(read_event_stream(spark, f"{tmp_path}/events"), f"{tmp_path}/checkpoint")
    monkeypatch.setattr(ImportRun, "record_rejections", record)
    stream().run_available(read_event_stream(spark, f"{tmp_path}/events"), f"{tmp_path}/checkpoint")
    want = bag(queries.replay_import(spark, folder))
    assert bag(stream().tables()) == want
    i.events.limit(50).coalesce(1).write.mode("append").parquet(f"{tmp_path}/events")
    stream().run_available(read_event_stream(spark, f"{tmp_path}/events"), f"{tmp_path}/checkpoint")
    assert bag(stream().tables()) == want

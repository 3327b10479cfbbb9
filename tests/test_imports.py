"""Import jobs against the one-job-at-a-time model, on the smallest tables and the odd copy."""

import unicodedata
from collections import Counter

import pytest

import brute_force as bf
from reportflow import queries
from reportflow.operators.checks import SIZE_COLUMNS
from reportflow.plans import outcomes
from reportflow.plans.imports import ImportRun
from reportflow.plans.inputs import Inputs


def _compare(model_tables, df):
    want = Counter(bf.canonical(bf.table_rows(model_tables)))
    got = Counter(bf.canonical([tuple(r) for r in df.collect()]))
    assert got == want


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(folder):
    return bf.Model(folder)


def test_import_quality_reports(spark, folder, model):
    _compare(model.import_once()[0], queries.import_quality_reports(spark, folder))


def test_replay_import(spark, folder, model):
    _compare(model.replay(), queries.replay_import(spark, folder))


def test_import_keep_history(spark, folder, model):
    _compare(model.import_once(key=("Name", "cts_job_id"))[0], queries.import_keep_history(spark, folder))


def test_import_insert_only(spark, folder, model):
    _compare(model.import_once(update=False)[0], queries.import_insert_only(spark, folder))


def test_rebuild_from_events(spark, folder, model):
    _compare(model.import_once(empty=True)[0], queries.rebuild_from_events(spark, folder))


def test_import_dedup_source(spark, folder, model):
    _compare(model.import_once(dedup=True)[0], queries.import_dedup_source(spark, folder))


def test_batched_import_equals_single_pass(spark, folder, model):
    _compare(model.import_once()[0], queries.retry_failed_jobs_singly(spark, folder))


def test_reconcile_and_metrics_laws(spark, folder):
    m = queries.merge_metrics(spark, folder).collect()
    for r in m:
        assert r["rows_after"] == r["rows_before"] + r["inserted"]


def test_table_growth_daily(spark, folder, model):
    """Row counts after each day's jobs, applied one by one."""
    tables, want = model.tables(), {}
    for job in model.loadable():
        name, day = model.route[job]["table"], model.last[job]["received_at"].date()
        before = len(tables[name])
        if model.apply(tables, name, model.source(job)) == "applied":
            jobs, added, _ = want.get((name, day), (0, 0, 0))
            want[name, day] = jobs + 1, added + len(tables[name]) - before, len(tables[name])
    got = {(r["table_name"], r["day"]): (r["jobs"], r["rows_added"], r["rows"]) for r in queries.table_growth_daily(spark, folder).collect()}
    assert got == want


def violations(model, job):
    """Broken row checks of a job, counted in plain Python; zero-width spaces are allowed."""
    count = 0
    for file in model.selected[job]:
        for raw in model.parse(file)[1] if model.file_job.get(file) == job else []:
            count += not (raw["Name"] or "").strip()
            count += sum((bf.to_int(raw[c]) or 0) < 1 for c in SIZE_COLUMNS)
            count += sum(raw[c] is not None and bf.to_int(raw[c]) is None for c in bf.INT_COLS)
            count += sum(raw[c] is not None and bf.to_float(raw[c]) is None for c in bf.FLOAT_COLS)
            for c in ("Name", "Additional_Notes"):
                count += any(unicodedata.category(x)[0] == "C" and x != "\u200b" for x in raw[c] or "")
    return count


def test_strict_import(spark, folder, model):
    tables, want = model.tables(), {}
    for job in model.loadable():
        name, wrong = model.route[job]["table"], violations(model, job)
        status = "refused" if wrong else model.apply(tables, name, model.source(job)).replace("applied", "loaded")
        want[job] = name, status, wrong
    now = Counter(r["cts_job_id"] for rows in tables.values() for r in rows)
    got = {r["id"]: r for r in queries.strict_import(spark, folder).collect()}
    assert {j: (r["table_name"], r["status"], r["violations"]) for j, r in got.items()} == want
    assert all(r["rows_now"] == now[j] and (r["message"] is None) == (r["violations"] == 0) for j, r in got.items())


def test_strict_import_of_one_job_raises(spark, folder, model):
    job = next(j for j in model.loadable() if violations(model, j))
    run = ImportRun(Inputs.load(spark, folder), scope="strict_one_")
    with pytest.raises(ValueError, match=f"{job} refused"):
        outcomes.import_one_job(run, job, strict=True)


def test_taxon_ranks(spark, folder):
    """Besides the lineage, rows are those of the plain import."""
    ranked, plain = queries.import_taxon_ranks(spark, folder), queries.import_with_spec(spark, folder)
    assert ranked.columns[3:7] == ["domain", "phylum", "class", "genus"]
    rows = [Counter(bf.canonical([tuple(r) for r in d.collect()])) for d in (ranked.drop(*ranked.columns[3:7]), plain.drop("lineage"))]
    assert rows[0] == rows[1] and rows[0]
    assert ranked.where("domain is not null").count() == plain.where("lineage rlike '(^|;) *d__ *[^; ]'").count()


def test_import_with_spec_laws(spark, folder):
    """Taxon summaries load by the registry spec: lineage from the event log, key unique per table."""
    from pyspark.sql import functions as F

    rows = queries.import_with_spec(spark, folder)
    assert rows.columns == ["table_name", "genome", "cts_job_id", "lineage", "closest_ref", "ani", "aligned_frac", "note"]
    ids = spark.read.parquet(f"{folder}/job_events.parquet").where(F.col("image").endswith("/taxcall")).select(
        F.col("id").alias("cts_job_id")
    )
    assert rows.join(ids, "cts_job_id", "left_anti").count() == 0

"""Import variants and run reports built on ``ImportRun``.

Variants: de-duplicated sources, quarantine of invalid rows, a single job, and
batched loading with isolation of failing jobs. Reports: per-job outcomes, daily
volume, per-job reconciliation, per-table merge metrics, lineage and stale
overwrites. All are DataFrame plans over the run's shared intermediate tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import (
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    NumberFormatException,
    PythonException,
    SparkRuntimeException,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportflow.functions.text import zoned_timestamp
from reportflow.operators.checks import validate_report_rows
from reportflow.operators.jobs import VALID_TABLE
from reportflow.operators.sequence import SEQ, UNIT, UNIT_JOB, MergeOutcome, apply_units
from reportflow.plans.imports import ImportRun, import_once_per_job, merge_once_per_job, only_columns
from reportflow.plans.inputs import Inputs
from reportflow.runtime import materialize, small_side
from reportflow.sources.events import latest_delivery_per_job
from reportflow.sources.ledger import Ledger
from reportflow.sources.reports import data_lines
from reportflow.spec import QUALITY_SPEC

# What a job's own files and rows can cause; failures of the cluster are of other kinds.
DATA_ERRORS = (
    ValueError,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    NumberFormatException,
    PythonException,
    SparkRuntimeException,
)

SUPPORTED_IMPORTERS = ("qualcheck", "taxcall")


# ---- variants -----------------------------------------------------------------------
def dedup_source(source: DataFrame, key: str = "Name") -> DataFrame:
    """Per job and non-NULL key keep only the row with the greatest (file, line_no).

    One aggregation picks the whole winning row; NULL-key rows are all kept.
    """
    others = [c for c in source.columns if c not in ("file", "line_no", UNIT_JOB, key)]
    best = (
        source.where(F.col(key).isNotNull())
        .groupBy(UNIT_JOB, key)
        .agg(F.max(F.struct("file", "line_no", *others)).alias("_b"))
        .select(UNIT_JOB, key, "_b.*")
    )
    return best.unionByName(source.where(F.col(key).isNull()))


def quarantine_import(run: ImportRun) -> DataFrame:
    """Import with rows failing any report-row check held back in a quarantine table.

    The quarantine table (rows as reported, with their violations) is written to the run's
    workspace; the remaining rows merge as in the once-per-job import.
    """
    rows = run.checked_source()
    held = rows.where(F.size("violations") > 0)
    held.select("cts_job_id", "file", "line_no", "table_name", SEQ, "text.*", "violations").write.parquet(f"{run.workspace}/quarantine")
    out = run.apply(run.job_units(), source=rows.where(F.size("violations") == 0), label="quarantine")
    run.record_rejections(out)
    return run.publish(out)


# Zero-width spaces come with names copied from web pages and do no harm.
ALLOWED_CONTROL = "\u200b"


def strict_import(run: ImportRun, allowed: str = ALLOWED_CONTROL) -> DataFrame:
    """Import only jobs whose rows all pass every report-row check; report on each job.

    A job with a violation is refused whole before anything of it is written; the others
    merge in order of their last delivery. Control characters in ``allowed`` are accepted.
    Returns id, table_name, status ('refused', 'conflict' or 'loaded'), the number of
    ``violations``, one ``message`` and ``rows_now``, the job's rows in the tables at the end.
    """
    rows = run.checked_source(allowed)
    last = F.array_max(F.transform("violations", lambda v: F.struct(v["rule"], v["message"])))
    found = rows.where(F.size("violations") > 0).groupBy(F.col("cts_job_id").alias("id")).agg(
        F.sum(F.size("violations")).alias("violations"), F.max(last).getField("message").alias("message")
    )
    found = materialize(found, f"{run.workspace}/refused_jobs")
    passed = run.job_units().join(found.select(F.col("id").alias(UNIT)), UNIT, "left_anti")
    out = run.apply(passed, source=rows, label="strict")
    tables = run.publish(out)
    now = tables.groupBy(F.col("cts_job_id").alias("id")).agg(F.count(F.lit(1)).alias("rows_now"))
    applied = out.units.select(F.col(UNIT).alias("id"), "applied")
    jobs = run.loadable.select("id", "table_name").join(found, "id", "left").join(applied, "id", "left").join(now, "id", "left")
    status = F.when(F.col("violations") > 0, "refused").when(F.col("applied"), "loaded").otherwise("conflict")
    return jobs.select(
        "id", "table_name", status.alias("status"), F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        "message", F.coalesce("rows_now", F.lit(0)).cast("bigint").alias("rows_now"),
    )


def import_one_job(run: ImportRun, job_id: str | None = None, strict: bool = False) -> DataFrame:
    """Load one job into its destination, as the per-event host calls the importer.

    Without ``job_id`` the loadable job with the most report rows is taken (ties to
    the smallest id). A job that cannot load raises ValueError with the reason; with
    ``strict``, so does one with a row that fails a check, before anything is written.
    """
    if job_id is None:
        # Lines are counted, not parsed.
        files = run.selected.where(F.col("file").isNotNull()).join(run.loadable.select("id"), "id")
        top = (
            data_lines(run.inputs.lines, run.spec.separator)
            .join(files.select("id", "file").distinct(), "file")
            .groupBy(F.col("id").alias(UNIT_JOB))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col(UNIT_JOB).asc())
            .limit(1)
            .collect()
        )
        if not top:
            raise ValueError("no loadable job")
        job_id = top[0][UNIT_JOB]
    state = run.job_status.where(F.col("id") == job_id).select("load_status", "table_name").collect()
    if not state:
        raise ValueError(f"job {job_id} is not routed to the {run.spec.name} importer")
    reason, table = state[0]
    if reason != "loadable":
        lacks = run.missing_columns.where(F.col("id") == job_id).select("missing_column").distinct().collect()
        detail = f" {sorted(r[0] for r in lacks)}" if lacks else f" (destination {table!r})"
        raise ValueError(f"job {job_id} can't be loaded: {reason}{detail}")
    start = run.target().where(F.col("table_name") == table)
    units = run.job_units().where(F.col(UNIT) == job_id)
    if strict:
        wrong = validate_report_rows(run.raw_rows(units.select(F.col(UNIT).alias("id"))), run.spec, ALLOWED_CONTROL).first()
        if wrong:
            raise ValueError(f"job {job_id} refused: {wrong['file']} line {wrong['line_no']}: {wrong['message']}")
    source = run.source_for(units.select(F.col(UNIT).alias("id")), "one_job")
    out = run.apply(units, target=start, source=source, label="one_job")
    return run.store.write(out.rows, [table])


def import_in_batches(run: ImportRun, period: str = "month") -> DataFrame:
    """Load jobs in shared batches of consecutive arrivals; isolate jobs that fail.

    Each batch (jobs whose last delivery falls in one ``period``) is parsed and
    merged on its own, starting from the previous batch's tables. Report lines are sorted
    into batches first, so that each one reads only its own. When a batch fails
    on its data, it is split in halves by arrival and retried until each failing job
    stands alone; those jobs are recorded with the error and skipped. Other failures,
    such as a full disk or a lost executor, end the import. The final tables equal
    loading every job once in arrival order.
    """
    jobs = run.loadable.withColumn("_batch", F.unix_micros(F.date_trunc(period, "received_at")))
    batches = [r[0] for r in jobs.select("_batch").distinct().orderBy("_batch").collect()]
    lines = run.lines_by_batch(jobs)
    tables = run.target()
    failures: list[tuple[str, str]] = []
    step = 0

    def attempt(units: DataFrame, tables: DataFrame, lines: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        src = run.source_for(units.select(F.col(UNIT_JOB).alias("id")), f"batch{step}", lines)
        out = run.apply(units, source=src, target=tables, label=f"batch{step}")
        return materialize(out.rows, f"{run.workspace}/batch{step}/rows")

    def load(units: DataFrame, tables: DataFrame, lines: DataFrame) -> DataFrame:
        try:
            return attempt(units, tables, lines)
        except DATA_ERRORS as exc:
            if units.count() == 1:
                failures.append((units.first()[UNIT], str(exc)))
                return tables
            place = F.percent_rank().over(Window.orderBy(SEQ, UNIT))
            half = materialize(units.withColumn("_later", place > 0.5), f"{run.workspace}/batch{step}/halves")
            first, rest = (half.where(c).drop("_later") for c in ("not _later", "_later"))
            return load(rest, load(first, tables, lines), lines)

    for b in batches:
        units = run.job_units().join(jobs.where(F.col("_batch") == b).select(F.col("id").alias(UNIT)), UNIT, "left_semi")
        tables = load(units, tables, lines.where(F.col("_batch") == b))
    if failures:
        run.spark.createDataFrame(failures, "id string, reason string").write.parquet(f"{run.workspace}/failed_jobs")
    names = [r[0] for r in run.loadable.select("table_name").distinct().collect()]
    loaded = small_side(run.spark.createDataFrame([(n,) for n in names], "table_name string"))
    written = run.store.write(tables.join(loaded, "table_name", "left_semi"), names)
    return written.unionByName(run.target().join(loaded, "table_name", "left_anti"))


def import_new_deliveries(inputs: Inputs, ledger: Ledger, scope: str = "") -> ImportRun:
    """One scheduled run: merge what the ``ledger`` doesn't list into the stored tables, and list it.

    Each job delivered since the last run is applied once, in order of its last such delivery.
    Repeated without new deliveries, a run changes nothing. Rejected jobs are recorded.
    """
    ledger.recover(ImportRun(inputs, scope=scope).store)
    new = ledger.new(inputs.events).persist()
    try:
        run = ImportRun(replace(inputs, events=new, current=None), scope=scope)
        # Looked up once: each look asks the catalog about every table and lists its files.
        start = run.target()
        outcome = run.apply(run.job_units(), target=start, label="jobs")
        run.record_rejections(outcome)
        run.publish(outcome, start=start, commit=lambda folders: ledger.commit(new, folders))
        return run
    finally:
        new.unpersist()


def import_on_schedule(inputs: Inputs, scope: str = "", period: str = "month") -> DataFrame:
    """Separate runs, each over the deliveries of one UTC ``period``, on the tables of the one before.

    The current rows are stored first; every run then finds its destinations in the catalog.
    """
    first = ImportRun(inputs, scope=scope)
    ledger = Ledger(inputs.spark, f"{first.workspace}/ledger")
    names = {r[0] for r in first.target().select("table_name").distinct().collect()}
    first.store.write(first.target(), list(names))
    events = inputs.events.withColumn("_period", F.trunc(utc_date("received_at"), period))
    for (start,) in events.select("_period").distinct().orderBy("_period").collect():
        run = import_new_deliveries(replace(inputs, events=events.where(F.col("_period") == F.lit(start)).drop("_period")), ledger, scope)
        names |= {r[0] for r in run.loadable.select("table_name").distinct().collect()}
        run.release()
    return first.store.read(list(names))


def retract_digest(inputs: Inputs, digest: str | None = None, scope: str = "") -> DataFrame:
    """Import all jobs, then redo the tables of one image version as if it had never delivered a job.

    Without ``digest``, the version with the second most loadable jobs is taken (ties to the
    smaller digest). Tables that no retracted job could load into aren't written again. The
    retracted jobs are listed in the run's workspace.
    """
    run = ImportRun(inputs, scope=scope)
    tables, _ = import_once_per_job(run)
    jobs = latest_delivery_per_job(inputs.events).select("id", "image_digest")
    if digest is None:
        ranked = jobs.join(run.loadable.select("id"), "id").groupBy("image_digest").count().orderBy(F.desc("count"), "image_digest").take(2)
        digest = ranked[1]["image_digest"] if len(ranked) > 1 else None
    gone = materialize(jobs.where(F.col("image_digest") == digest).select("id"), f"{run.workspace}/retracted_jobs")
    names = [r[0] for r in run.loadable.join(gone, "id", "left_semi").select("table_name").distinct().collect()]
    affected = small_side(run.spark.createDataFrame([(n,) for n in names], "table_name string"))
    left = run.job_units().join(gone.select(F.col("id").alias(UNIT)), UNIT, "left_anti").join(affected, "table_name", "left_semi")
    redone = run.apply(left, target=run.target().join(affected, "table_name", "left_semi"), label="without")
    run.record_rejections(redone, "rejected_without")
    return tables.join(affected, "table_name", "left_anti").unionByName(run.store.write(redone.rows, names))


def link_quality_to_taxa(quality: DataFrame, taxa: DataFrame) -> DataFrame:
    """Quality and taxon rows of the same genome of one user, and those without a counterpart."""
    owner = F.substring_index("table_name", ".", 1)
    q = quality.select(
        owner.alias("namespace"), F.col("Name").alias("genome"), F.col("cts_job_id").alias("quality_job"),
        "Completeness", "Contamination", "Genome_Size", "GC_Content",
    )
    t = taxa.select(owner.alias("namespace"), "genome", F.col("cts_job_id").alias("taxon_job"), "lineage", "closest_ref", "ani")
    return q.join(t, ["namespace", "genome"], "full").select(
        "namespace", "genome", "quality_job", "taxon_job", "Completeness", "Contamination", "Genome_Size", "GC_Content",
        "lineage", "closest_ref", "ani",
    )


# ---- reports ------------------------------------------------------------------------
def _spec_outcomes(run: ImportRun) -> DataFrame:
    """(id, status, rows) for the jobs routed to one importer."""
    out = merge_once_per_job(run, empty_start=run.spec.name != QUALITY_SPEC.name)
    applied = out.units.select(F.col(UNIT_JOB).alias("id"), "applied")
    counts = run.source.groupBy(F.col(UNIT_JOB).alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    j = run.job_status.join(applied, "id", "left").join(counts, "id", "left")
    status = F.when(F.col("load_status") != "loadable", F.col("load_status")).when(
        ~F.col("applied"), F.lit("conflict")
    ).otherwise(F.lit("loaded"))
    return j.select(
        "id",
        status.alias("status"),
        F.when(status == "loaded", F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def job_outcomes(inputs: Inputs, spec_lookup) -> DataFrame:
    """For every job: importer, destination, and 'loaded' or the first reason it was not."""
    quality = ImportRun(inputs, QUALITY_SPEC, transform=only_columns(QUALITY_SPEC))
    per_spec = _spec_outcomes(quality)
    if not inputs.importers.where("name = 'taxcall'").isEmpty():
        spec = spec_lookup(inputs.importers, "taxcall")
        per_spec = per_spec.unionByName(_spec_outcomes(ImportRun(inputs, spec, transform=only_columns(spec))))
    return _outcome_rows(quality.routes, per_spec)


def _outcome_rows(routes: DataFrame, per_spec: DataFrame) -> DataFrame:
    p = per_spec.withColumnRenamed("status", "_st")
    j = routes.join(p, "id", "left")
    status = (
        F.when(F.col("status").isin("unrouted", "ambiguous"), F.col("status"))
        .when(~F.col("importer").isin(*SUPPORTED_IMPORTERS), F.lit("unsupported"))
        .otherwise(F.col("_st"))
    )
    return j.select(
        "id",
        "importer",
        "table_name",
        status.alias("status"),
        F.when(status == "loaded", F.coalesce("rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        "received_at",
        "namespace_prefix",
    )


def utc_date(instant: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def volume_daily(inputs: Inputs, outcomes: DataFrame) -> DataFrame:
    """Per (UTC day of last delivery, namespace_prefix): jobs, loaded, rejected, rows."""
    q = outcomes.where(F.col("importer") == QUALITY_SPEC.name)
    return q.groupBy(utc_date("received_at").alias("day"), "namespace_prefix").agg(
        F.count_distinct("id").alias("jobs"),
        F.sum((F.col("status") == "loaded").cast("bigint")).alias("loaded"),
        F.sum((F.col("status") != "loaded").cast("bigint")).alias("rejected"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def reconcile(run: ImportRun) -> DataFrame:
    """Per loadable job: rows supplied, rows of it in the tables afterwards, status."""
    out = merge_once_per_job(run)
    rows = out.rows
    supplied = run.source.groupBy(F.col(UNIT_JOB).alias("id")).agg(F.count(F.lit(1)).alias("source_rows"))
    now = rows.groupBy(F.col("cts_job_id").alias("id")).agg(F.count(F.lit(1)).alias("rows_now"))
    units = out.units.select(F.col(UNIT_JOB).alias("id"), "table_name", "applied")
    j = units.join(supplied, "id", "left").join(now, "id", "left")
    return j.select(
        "id",
        "table_name",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.when(F.col("applied"), F.coalesce("rows_now", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_now"),
        F.when(F.col("applied"), F.lit("loaded")).otherwise(F.lit("conflict")).alias("status"),
    )


def needed_tables(run: ImportRun) -> DataFrame:
    """Valid destinations of the spec's jobs that select at least one report."""
    with_reports = run.selected.where(F.col("file").isNotNull()).select("id").distinct()
    return (
        run.routes.where((F.col("status") == "routed") & (F.col("importer") == run.spec.name) & F.col("valid"))
        .join(with_reports, "id", "left_semi")
        .select("table_name")
        .distinct()
    )


def ensure_tables(run: ImportRun) -> DataFrame:
    """Create every needed destination that does not exist yet; report all tables.

    Existing tables are registered with their rows; missing namespaces and empty
    typed tables are created. Output: table_name, created, row_count.
    """
    current = run.target()
    existing = current.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    run.store.write(current, [r[0] for r in existing.select("table_name").collect()])
    created = run.store.ensure([r[0] for r in needed_tables(run).collect()])
    made = run.spark.createDataFrame([(n,) for n in created], "table_name string")
    return existing.select("table_name", F.lit(False).alias("created"), F.col("row_count").cast("bigint")).unionByName(
        made.select("table_name", F.lit(True).alias("created"), F.lit(0).cast("bigint").alias("row_count"))
    )


def merge_metrics(run: ImportRun) -> DataFrame:
    """What the once-per-job import did to each destination table.

    inserted and replaced follow from the per-key aggregates of the merge: a key
    already present is replaced at every applied occurrence; a new key is inserted
    by its first applied job and replaced by every later one. NULL-key rows are
    inserted by every applied job.
    """
    out = merge_once_per_job(run)
    rows = out.rows
    ks = out.key_stats
    per_key = ks.select(
        "table_name",
        F.when(F.col("g") > 0, F.lit(0)).otherwise(F.col("c_first")).alias("ins"),
        F.when(F.col("g") > 0, F.col("n_app") * F.col("g"))
        .otherwise((F.col("n_app") - 1) * F.col("c_first"))
        .alias("rep"),
    ).groupBy("table_name").agg(F.sum("ins").alias("ins"), F.sum("rep").alias("rep"))
    applied = out.units.where("applied").select("table_name", UNIT_JOB)
    nulls = (
        run.source.where(F.col("Name").isNull())
        .join(applied, ["table_name", UNIT_JOB])
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("null_ins"))
    )
    jobs = out.units.groupBy("table_name").agg(
        F.sum(F.col("applied").cast("bigint")).alias("jobs_applied"),
        F.sum((~F.col("applied")).cast("bigint")).alias("jobs_rejected"),
    )
    before = run.target().groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_before"))
    after = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_after"))
    tables = run.target().select("table_name").union(needed_tables(run)).distinct()

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return (
        tables.join(before, "table_name", "left")
        .join(after, "table_name", "left")
        .join(per_key, "table_name", "left")
        .join(nulls, "table_name", "left")
        .join(jobs, "table_name", "left")
        .select(
            "table_name",
            z("rows_before").alias("rows_before"),
            z("rows_after").alias("rows_after"),
            (z("ins") + z("null_ins")).alias("inserted"),
            z("rep").alias("replaced"),
            z("jobs_applied").alias("jobs_applied"),
            z("jobs_rejected").alias("jobs_rejected"),
        )
    )


def table_growth(run: ImportRun) -> DataFrame:
    """Rows per destination on each UTC day of last delivery with an applied job.

    Rows are added by NULL keys of every applied job and, for a key that the table lacked,
    by the first applied job that has it; all else replaces. So the tables of past days
    follow from the aggregates of one merge. Returns table_name, day, jobs, rows_added, rows.
    """
    out = merge_once_per_job(run)
    day = utc_date(f"{SEQ}.received_at").alias("day")
    jobs = out.units.where("applied").select("table_name", F.col(UNIT_JOB).alias("job"), day)
    new = out.key_stats.where("g = 0").groupBy("table_name", F.col("first_job").alias("job")).agg(F.sum("c_first").alias("n"))
    unnamed = run.source.where(" or ".join(f"`{k}` is null" for k in run.spec.key)).groupBy("table_name", F.col(UNIT_JOB).alias("job")).agg(F.count(F.lit(1)).alias("n"))
    added = new.unionByName(unnamed).groupBy("table_name", "job").agg(F.sum("n").alias("n"))
    days = jobs.join(added, ["table_name", "job"], "left").groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("jobs"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_added")
    )
    before = run.target().groupBy("table_name").agg(F.count(F.lit(1)).alias("before"))
    so_far = F.sum("rows_added").over(Window.partitionBy("table_name").orderBy("day"))
    return days.join(before, "table_name", "left").select(
        "table_name", "day", "jobs", "rows_added", (so_far + F.coalesce("before", F.lit(0))).alias("rows")
    )


def lineage_summary(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Per (table, job id): rows, distinct names, and whether the job is in the event log."""
    ids = events.select(F.col("id").alias("cts_job_id")).distinct().withColumn("_now", F.lit(True))
    g = rows.groupBy("table_name", "cts_job_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Name").alias("names")
    )
    return g.join(ids, "cts_job_id", "left").select(
        "table_name", "cts_job_id", "rows", "names", F.coalesce("_now", F.lit(False)).alias("loaded_now")
    )


def stale_overwrites(run: ImportRun) -> DataFrame:
    """Keys whose winning (latest-arriving) job completed before another job reporting them."""
    out = merge_once_per_job(run)
    ok_jobs = out.units.where("applied").select(F.col(UNIT_JOB).alias("cts_job_id"))
    keys = (
        run.source.where(F.col("Name").isNotNull())
        .select("table_name", "Name", "cts_job_id", SEQ)
        .distinct()
        .join(ok_jobs, "cts_job_id", "left_semi")
    )
    done = run.routes.select(F.col("id").alias("cts_job_id"), zoned_timestamp(F.col("completion_time")).alias("done"))
    k = keys.join(done, "cts_job_id", "left")
    g = k.groupBy("table_name", "Name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.max_by(F.struct("cts_job_id", "done"), SEQ).alias("_w"),
        F.max("done").alias("_newest"),
        F.max_by("cts_job_id", "done").alias("newest_job"),
    )
    return g.where(
        (F.col("jobs") >= 2) & F.col("_w.done").isNotNull() & (F.col("_w.done") < F.col("_newest"))
    ).select("table_name", "Name", F.col("_w.cts_job_id").alias("winner_job"), "newest_job", F.col("jobs").cast("bigint"))

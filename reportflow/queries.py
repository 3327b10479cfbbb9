"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``job_events``, ``report_lines``, ``genome_quality``, ``importers`` and
``digest_overrides``, as ``<name>.parquet``) and returns the job's result as a
DataFrame. Jobs that publish tables write them under a fresh folder in the
cluster's shared checkpoint directory and return the rows read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators import checks, profile
from reportflow.operators.compare import diff_tables as _diff
from reportflow.operators.conditions import Condition, Overlap
from reportflow.operators.jobs import job_report_files, resolve_target_table as _resolve
from reportflow.operators.jobs import route_by_digest as _by_digest
from reportflow.operators.lineage import conform_to_schema as _conform
from reportflow.operators.lineage import split_lineage, stamp_lineage as _stamp
from reportflow.operators.merge import last_job_per_key, merge_conflicts as _conflicts
from reportflow.operators.merge import merge_on_completeness, merge_tables
from reportflow.operators.sequence import SEQ, UNIT_JOB
from reportflow.plans.declared import DeclaredRun
from reportflow.plans.imports import ImportRun, import_once_per_job, merge_once_per_job, only_columns
from reportflow.plans.history import representatives, table_history as _history
from reportflow.plans.inputs import Inputs
from reportflow.plans import outcomes
from reportflow.sources.events import latest_delivery_per_job as _latest
from reportflow.runtime import materialize, new_workspace
from reportflow.sources.files import read_report_lines
from reportflow.sources.reports import report_files, scan_reports
from reportflow.spec import QUALITY_SPEC, ReportSpec, table_schema

TABLE_COLUMNS = [f.name for f in table_schema(QUALITY_SPEC).fields]
SCHEMA_COLUMNS = QUALITY_SPEC.columns
# Columns of taxon, bin, assembly and annotation tables, in the order of a joint result.
TASK_COLUMNS = [
    "genome", "lineage", "closest_ref", "ani", "aligned_frac", "note",
    "bin", "source_bins", "contigs", "total_length", "score", "parent_bin", "redundancy", "remark",
    "assembly", "min_length", "n50", "gc",
    "feature_id", "kind", "start_pos", "end_pos", "strand", "product",
]


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.load(spark, folder)


def trial_scope() -> str:
    """Namespace prefix for one run over a folder, apart from the tables users read."""
    return f"run_{uuid.uuid4().hex[:12]}_"


def _run(spark: SparkSession, folder: str, spec: ReportSpec = QUALITY_SPEC) -> ImportRun:
    return ImportRun(_inputs(spark, folder), spec, scope=trial_scope())


def _report_run(spark: SparkSession, folder: str, *columns: str) -> ImportRun:
    """A run for a report that reads only the merge key, the job id and ``columns`` of the tables."""
    return ImportRun(_inputs(spark, folder), scope=trial_scope(), transform=only_columns(QUALITY_SPEC, *columns))


def registry_spec(importers: DataFrame, name: str) -> ReportSpec:
    """The report spec an importer declares in its registry metadata."""
    rows = importers.where(F.col("name") == name).select("name", "image", "importer_meta").collect()
    if len(rows) != 1:
        raise ValueError(f"expected one registry entry named {name!r}, found {len(rows)}")
    r = rows[0]
    return ReportSpec.from_meta(r["name"], r["image"], dict(r["importer_meta"] or {}))


# ---- events and routing ---------------------------------------------------------------
def latest_delivery_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's last delivery, with its delivery count and first arrival."""
    return _latest(_inputs(spark, folder).events).select(
        "id", "delivery_id", "received_at", "namespace_prefix", "image", "image_digest",
        "completion_time", "deliveries", "first_received",
    )


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late and how often each job's completion event arrived."""
    return profile.delivery_lag(_inputs(spark, folder).events)


def route_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every job paired with the importer registered for its image."""
    return _run(spark, folder).routes.select("id", "image", "status", "importer", "py_module")


def route_by_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Routed jobs with per-digest metadata overrides applied."""
    return _by_digest(_run(spark, folder).routes)


def resolve_target_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's destination table from its prefix and importer metadata."""
    return _resolve(_run(spark, folder).routes)


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Registry specs and overrides that would misroute jobs or fail every import."""
    i = _inputs(spark, folder)
    return profile.registry_validation(i.importers, i.overrides, i.events)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or falsy job-event fields."""
    return checks.check_event_fields(_inputs(spark, folder).events)


def check_tz_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Completion times that are missing or carry no time zone."""
    return checks.check_tz_aware(_inputs(spark, folder).events)


# ---- manifests and reports ------------------------------------------------------------
def select_job_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each quality job's report files, and the jobs that have none."""
    return _run(spark, folder).selected


def manifest_path_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries a file reader could mishandle."""
    r = _run(spark, folder)
    return profile.manifest_path_issues(r.inputs.events, r.selected, r.inputs.lines)


def scan_tsv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality report file named in any manifest, as one all-string table."""
    i = _inputs(spark, folder)
    files = report_files(i.events, QUALITY_SPEC.suffix)
    return scan_reports(i.lines, files, QUALITY_SPEC)


def scan_csv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every taxon summary file named in any manifest, comma-separated with quoting."""
    i = _inputs(spark, folder)
    spec = registry_spec(i.importers, "taxcall")
    files = report_files(i.events, spec.suffix)
    return scan_reports(i.lines, files, spec)


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report rows tagged with the job whose manifest lists their file."""
    i = _inputs(spark, folder)
    return _stamp(i.events, i.lines, QUALITY_SPEC)


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Selected report files lacking a schema column, one row per missing column."""
    return _run(spark, folder).missing_columns


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped report rows cast to the table types, bad values as NULL."""
    i = _inputs(spark, folder)
    return _conform(_stamp(i.events, i.lines, QUALITY_SPEC), QUALITY_SPEC)


def header_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files whose header deviates from the standard column order."""
    r = _run(spark, folder)
    return profile.header_mismatch_files(r.selected, r.inputs.lines, QUALITY_SPEC.report_columns)


def null_name_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows without a genome name, with how often their job was delivered."""
    i = _inputs(spark, folder)
    return profile.null_name_rows(_stamp(i.events, i.lines, QUALITY_SPEC), i.events)


def duplicate_names_in_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Genome names one job reports more than once."""
    i = _inputs(spark, folder)
    return profile.duplicate_names_in_jobs(_stamp(i.events, i.lines, QUALITY_SPEC))


def skipped_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Declared input count against genomes reported, per quality job."""
    r = _run(spark, folder)
    stamped = _stamp(r.inputs.events, r.inputs.lines, QUALITY_SPEC)
    return profile.skipped_inputs(r.selected, stamped, r.inputs.events)


def frequent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Genome names on more than 1% of report rows."""
    i = _inputs(spark, folder)
    return profile.frequent_names(_stamp(i.events, i.lines, QUALITY_SPEC))


def approx_rows_per_file_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distribution of data rows per selected report file."""
    r = _run(spark, folder)
    files = r.selected.where(F.col("file").isNotNull()).select("file").distinct()
    rows = scan_reports(r.inputs.lines, files, QUALITY_SPEC, columns=["Name"])
    return profile.rows_per_file_quantiles(r.selected, r.inputs.lines, rows)


# ---- row checks -----------------------------------------------------------------------
def check_string(spark: SparkSession, folder: str) -> DataFrame:
    """Genome names stripped of surrounding white space, blank ones flagged."""
    i = _inputs(spark, folder)
    return checks.check_string(_stamp(i.events, i.lines, QUALITY_SPEC))


def check_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or too small size and count values (minimum 1)."""
    typed = conform_to_schema(spark, folder)
    return checks.check_minimum(typed, checks.SIZE_COLUMNS, 1)


def find_control_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the first invisible character in names and notes."""
    i = _inputs(spark, folder)
    return checks.control_positions(_stamp(i.events, i.lines, QUALITY_SPEC))


def lost_cast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report cells whose text was lost in casting."""
    i = _inputs(spark, folder)
    return checks.lost_casts(_stamp(i.events, i.lines, QUALITY_SPEC), QUALITY_SPEC).select(
        "file", "line_no", "column", "cts_job_id", "raw"
    )


def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All report-row checks in one pass, as one violations table."""
    i = _inputs(spark, folder)
    return checks.validate_report_rows(_stamp(i.events, i.lines, QUALITY_SPEC), QUALITY_SPEC)


# ---- single merges ------------------------------------------------------------------
def _batch_source(run: ImportRun) -> DataFrame:
    return last_job_per_key(run.source)


def batch_last_job_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One merge source per destination: each genome's rows from its latest job only."""
    return _batch_source(_run(spark, folder)).select(*TABLE_COLUMNS)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch into each destination by Name, replacing matched rows whole."""
    r = _run(spark, folder)
    source = materialize(_batch_source(r), f"{r.workspace}/batch")
    out = merge_tables(source, r.target(), SCHEMA_COLUMNS, ["Name"], f"{r.workspace}/upsert")
    return r.publish(out).select(*TABLE_COLUMNS)


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Add only genomes a destination does not have yet."""
    r = _run(spark, folder)
    names = _seed(r)
    source = materialize(_batch_source(r), f"{r.workspace}/batch")
    out = merge_tables(source, r.target(), SCHEMA_COLUMNS, ["Name"], f"{r.workspace}/insert", update=False)
    names += r.store.append(out.added)
    return r.store.read(names).select(*TABLE_COLUMNS)


def merge_keep_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every job's rows keyed on Name plus job id, keeping each job's result."""
    r = _run(spark, folder)
    out = merge_tables(r.source, r.target(), SCHEMA_COLUMNS, ["Name", "cts_job_id"], f"{r.workspace}/history")
    return r.publish(out).select(*TABLE_COLUMNS)


def merge_on_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert under a null-safe Name match that accepts no lower completeness."""
    r = _run(spark, folder)
    rows = merge_on_completeness(_batch_source(r), r.target(), SCHEMA_COLUMNS)
    return rows.select(*TABLE_COLUMNS)


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows that several batch rows match, found before anything is written."""
    r = _report_run(spark, folder)
    return _conflicts(_batch_source(r), r.target())


# ---- imports ------------------------------------------------------------------------
def import_quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load every quality job once, in order of its last delivery, upserting on Name."""
    rows, _ = import_once_per_job(_run(spark, folder))
    return rows.select(*TABLE_COLUMNS)


def import_every_column(spark: SparkSession, folder: str) -> DataFrame:
    """Load every quality job with the report columns that the tables don't know, as a map."""
    i = _inputs(spark, folder)
    i = replace(i, current=i.current.withColumn("added", F.expr("cast(map() AS map<string,string>)")))
    rows, _ = import_once_per_job(ImportRun(i, scope=trial_scope(), added="added"))
    return rows.select(*TABLE_COLUMNS, "added")


def import_report_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load every quality job from its report files, opened by manifest path below ``root``."""
    i, path = _inputs(spark, folder), new_workspace(spark, "report-files")
    files = job_report_files(i.events, QUALITY_SPEC)
    i = replace(i, lines=read_report_lines(spark, root, files, path))
    rows, _ = import_once_per_job(ImportRun(i, scope=trial_scope()))
    return rows.select(*TABLE_COLUMNS)


def _declared(spark: SparkSession, folder: str, name: str | None = None) -> DeclaredRun:
    table = lambda t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet")
    registry, lines = table("importer_specs"), table("task_report_lines")
    if name:
        return DeclaredRun(table("job_events"), lines, registry, trial_scope(), only=name)
    return DeclaredRun(table("job_events"), lines.unionByName(table("report_lines")), registry, trial_scope())


def import_declared_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run every importer of the registry over all jobs, each as its entry declares."""
    rows = _declared(spark, folder).run(_inputs(spark, folder).current.select(*TABLE_COLUMNS))
    known = [*TABLE_COLUMNS, *TASK_COLUMNS]
    return rows.select(*known, *(c for c in rows.columns if c.lower() not in {k.lower() for k in known}))


# Features of one genome that share a position, whatever they are.
SHARED_POSITION = Condition(
    "target.genome = source.genome AND target.start_pos <= source.end_pos AND target.end_pos >= source.start_pos",
    overlap=Overlap(("start_pos", "end_pos"), ("start_pos", "end_pos")),
)


def import_features_by_position(
    spark: SparkSession, folder: str, condition: Condition = SHARED_POSITION, update: bool = False
) -> DataFrame:
    """Load gene annotations, by default only where their genome has none yet."""
    run = _declared(spark, folder, "annotate")
    run.importers = [replace(i, condition=condition, update=update) for i in run.importers]
    return run.run()


def rebuild_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every destination table from the event history alone."""
    rows, _ = import_once_per_job(_run(spark, folder), empty_start=True)
    return rows.select(*TABLE_COLUMNS)


def import_keep_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every quality job once, keyed on Name plus job id."""
    rows, _ = import_once_per_job(_run(spark, folder), key=["Name", "cts_job_id"])
    return rows.select(*TABLE_COLUMNS)


def import_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Load every quality job once, adding only genomes a destination lacks."""
    r = _run(spark, folder)
    out = r.apply(r.job_units(), update=False, label="insert_only")
    return r.publish(out).select(*TABLE_COLUMNS)


def import_dedup_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load every quality job once, each job's rows first reduced to one per Name."""
    r = _run(spark, folder)
    source = materialize(outcomes.dedup_source(r.source), f"{r.workspace}/dedup/source")
    out = r.apply(r.job_units(), source=source, label="dedup")
    r.record_rejections(out)
    return r.publish(out).select(*TABLE_COLUMNS)


def replay_import(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the event log exactly as delivered, every redelivery included."""
    r = _run(spark, folder)
    out = r.apply(r.delivery_units(), label="replay")
    r.record_rejections(out, "rejected_deliveries")
    return r.publish(out).select(*TABLE_COLUMNS)


def import_with_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Load taxon summaries driven by the registry spec: suffix, separator, schema, key, mode."""
    i = _inputs(spark, folder)
    spec = registry_spec(i.importers, "taxcall")
    r = ImportRun(i, spec, scope=trial_scope())
    rows, _ = import_once_per_job(r, empty_start=True)
    return rows.select("table_name", *spec.columns)


def import_taxon_ranks(spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame] = split_lineage) -> DataFrame:
    """Load taxon summaries through a row transformation; by default lineages are split into ranks."""
    i = _inputs(spark, folder)
    r = ImportRun(i, registry_spec(i.importers, "taxcall"), scope=trial_scope(), transform=transform)
    rows, _ = import_once_per_job(r, empty_start=True)
    return rows.select("table_name", *r.table.columns)


def strict_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import quality jobs whose rows all pass the checks; say what became of each job."""
    return outcomes.strict_import(_run(spark, folder))


def import_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Import month by month, each run merging new deliveries into the tables of the last."""
    return outcomes.import_on_schedule(_inputs(spark, folder), trial_scope()).select(*TABLE_COLUMNS)


def retract_image_version(spark: SparkSession, folder: str) -> DataFrame:
    """Take back all that one image version loaded and restore what other jobs had supplied."""
    return outcomes.retract_digest(_inputs(spark, folder), scope=trial_scope()).select(*TABLE_COLUMNS)


def link_quality_to_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Imported genome quality beside the taxon calls for the same genomes of each user."""
    return outcomes.link_quality_to_taxa(*_quality_and_taxa(spark, folder))


def _quality_and_taxa(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows of both kinds of tables, with their measures and taxa, after an import that writes none."""
    r = _report_run(spark, folder, "Completeness", "Contamination", "Genome_Size", "GC_Content")
    spec = registry_spec(r.inputs.importers, "taxcall")
    taxa = ImportRun(r.inputs, spec, transform=only_columns(spec, "genome", "lineage", "closest_ref", "ani"))
    return merge_once_per_job(r).rows, merge_once_per_job(taxa, empty_start=True).rows


def representative_genomes(spark: SparkSession, folder: str, rank: str = "genus") -> DataFrame:
    """Each user's best genome of every genus, or of another rank, after an import."""
    return representatives(*_quality_and_taxa(spark, folder), rank)


def quarantine_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import quality reports, holding rows that fail validation in a quarantine table."""
    r = _run(spark, folder)
    return outcomes.quarantine_import(r).select(*TABLE_COLUMNS)


def import_one_job(spark: SparkSession, folder: str, job_id: str | None = None) -> DataFrame:
    """Load a single job into its destination, as the per-event host calls the importer."""
    r = _run(spark, folder)
    return outcomes.import_one_job(r, job_id).select(*TABLE_COLUMNS)


def retry_failed_jobs_singly(spark: SparkSession, folder: str) -> DataFrame:
    """Import in shared batches, splitting failing batches until failing jobs stand alone."""
    r = _run(spark, folder)
    return outcomes.import_in_batches(r).select(*TABLE_COLUMNS)


# ---- run reports --------------------------------------------------------------------
def import_job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Which importer took each job, where it went and why it was rejected."""
    return outcomes.job_outcomes(_inputs(spark, folder), registry_spec).select(
        "id", "importer", "table_name", "status", "rows"
    )


def import_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily jobs loaded and rejected and rows read per user namespace."""
    i = _inputs(spark, folder)
    return outcomes.volume_daily(i, outcomes.job_outcomes(i, registry_spec))


def reconcile_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per loadable job: rows supplied against rows of it left after the import."""
    return outcomes.reconcile(_report_run(spark, folder))


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination: rows before and after, inserted, replaced, jobs applied and rejected."""
    return outcomes.merge_metrics(_report_run(spark, folder))


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Which jobs the rows of each destination came from after an import."""
    r = _report_run(spark, folder)
    return outcomes.lineage_summary(merge_once_per_job(r).rows, r.inputs.events)


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct genomes per destination after an import."""
    rows = merge_once_per_job(_report_run(spark, folder)).rows
    return rows.groupBy("table_name").agg(F.approx_count_distinct("Name", 0.01).cast("bigint").alias("names"))


def diff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Destination tables before and after an import, compared by table and Name."""
    r = _run(spark, folder)
    after = merge_once_per_job(r).rows
    return _diff(r.target().select(*TABLE_COLUMNS), after.select(*TABLE_COLUMNS))


def replay_safety_check(spark: SparkSession, folder: str) -> DataFrame:
    """Tables loaded once per job against tables loaded from every delivery."""
    r = _run(spark, folder)
    replayed = r.apply(r.delivery_units(), label="replay").rows
    return _diff(merge_once_per_job(r).rows.select(*TABLE_COLUMNS), replayed.select(*TABLE_COLUMNS))


def table_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each destination after each day of an import."""
    return outcomes.table_growth(_report_run(spark, folder))


def table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that a table row had during an import, with the time it was valid."""
    return _history(_run(spark, folder))


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Genomes whose loaded values come from an older job than another that reported them."""
    return outcomes.stale_overwrites(_report_run(spark, folder))


# ---- tables -------------------------------------------------------------------------
def _seed(r: ImportRun) -> list[str]:
    """Store the current rows as tables; returns their names."""
    names = [x[0] for x in r.target().select("table_name").distinct().collect()]
    r.store.write(r.target(), names)
    return names


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create every destination imports need that does not exist yet."""
    return outcomes.ensure_tables(_run(spark, folder))


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of every destination, ordered by table and Name."""
    r = _run(spark, folder)
    return r.store.read(_seed(r)).select(*TABLE_COLUMNS).orderBy(
        F.col("table_name").asc(), F.col("Name").asc_nulls_first()
    )


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each destination's contents with its named rows, as a new version."""
    r = _run(spark, folder)
    names = _seed(r)
    return r.store.write(r.target().where(F.col("Name").isNotNull()), names).select(*TABLE_COLUMNS)

"""Loading many jobs' reports into their destination tables in one distributed run.

``ImportRun`` derives, once per run, everything the import variants share: each
job's routing and destination, its selected report files, header checks, and the
typed source rows of every loadable job (written to the run's shared workspace so
that later stages and retries never re-parse the reports). The variants differ
only in the merge units they apply and in the key and mode of the merge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.operators.checks import with_violations
from reportflow.operators.jobs import job_report_files, job_routes, select_job_outputs
from reportflow.operators.lineage import conform_to_schema, require_columns
from reportflow.operators.sequence import SEQ, UNIT, UNIT_JOB, MergeOutcome, apply_units
from reportflow.plans.inputs import Inputs
from reportflow.runtime import materialize, new_workspace, small_side
from reportflow.sources.events import deliveries
from reportflow.sources.reports import scan_reports
from reportflow.sources.tables import TableStore
from reportflow.spec import LINEAGE_COLUMN, QUALITY_SPEC, ReportSpec


class ImportRun:
    """One import run of a report spec over an event log.

    ``transform`` changes the typed rows before they are merged. It may add, drop and compute
    columns, but must keep the merge key and ``cts_job_id``; tables get the schema it returns.
    ``added`` names a further table column, a map of all report columns that the spec lacks.
    """

    def __init__(
        self,
        inputs: Inputs,
        spec: ReportSpec = QUALITY_SPEC,
        workspace: str | None = None,
        scope: str = "",
        transform: Callable[[DataFrame], DataFrame] | None = None,
        added: str | None = None,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.spec = spec
        self.workspace = workspace or new_workspace(self.spark, spec.name)
        self.transform = transform or (lambda rows: rows)
        # The spec as its tables have it; ``spec`` itself describes the report files.
        self.added = [added] if added else []
        typed = self.spark.createDataFrame([], spec.schema).withColumns({c: F.lit(None).cast("map<string,string>") for c in self.added})
        self.table = replace(spec, schema=self.transform(typed).schema)
        self.store = TableStore(self.spark, f"{self.workspace}/tables", self.table.schema, scope)

    def release(self) -> None:
        """Give back the memory of what this run has cached; it is computed again if needed."""
        for name in ("routes", "selected", "missing_columns", "loadable"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    # ---- per-job facts -------------------------------------------------------------
    @cached_property
    def routes(self) -> DataFrame:
        """Every job with its routing and destination (one row per job id)."""
        return job_routes(self.inputs.events, self.inputs.importers, self.inputs.overrides).cache()

    @cached_property
    def selected(self) -> DataFrame:
        """(id, file, uri) for the spec's jobs; file NULL for a job without reports."""
        return select_job_outputs(self.inputs.events, self.spec).cache()

    @cached_property
    def missing_columns(self) -> DataFrame:
        """(id, file, missing_column) for selected files lacking a report column."""
        return require_columns(self.inputs.events, self.inputs.lines, self.spec).cache()

    @cached_property
    def job_status(self) -> DataFrame:
        """Each routed-to-spec job's load decision before merging.

        status: 'no_reports', 'no_table', 'bad_table', 'missing_columns' or 'loadable'.
        """
        mine = self.routes.where(
            (F.col("status") == "routed") & (F.col("importer") == self.spec.name)
        )
        has_files = self.selected.where(F.col("file").isNotNull()).select("id").distinct().withColumn(
            "_files", F.lit(True)
        )
        lacking = self.missing_columns.select("id").distinct().withColumn("_lacks", F.lit(True))
        j = mine.join(has_files, "id", "left").join(lacking, "id", "left")
        status = (
            F.when(F.col("_files").isNull(), "no_reports")
            .when(F.col("table_name").isNull(), "no_table")
            .when(~F.col("valid"), "bad_table")
            .when(F.col("_lacks").isNotNull(), "missing_columns")
            .otherwise("loadable")
        )
        return j.select(
            "id",
            "table_name",
            "namespace_prefix",
            "received_at",
            "delivery_id",
            F.struct("received_at", "delivery_id").alias(SEQ),
            status.alias("load_status"),
        )

    @cached_property
    def loadable(self) -> DataFrame:
        """Jobs that can be merged: id, table_name and their arrival order ``_seq``."""
        j = self.job_status.where(F.col("load_status") == "loadable").select(
            "id", "table_name", "received_at", "delivery_id", SEQ
        )
        return j.cache()

    # ---- rows --------------------------------------------------------------------
    def raw_rows(self, jobs: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
        """Text report rows of the loadable jobs, optionally only of ``jobs`` (an id column).

        ``lines`` can stand in for the report lines of the inputs if it has all those of ``jobs``.
        """
        loadable = self.loadable
        if jobs is not None:
            loadable = loadable.join(jobs, "id", "left_semi")
        files = job_report_files(self.inputs.events, self.spec).join(
            loadable.select(F.col("id").alias(LINEAGE_COLUMN), "table_name", SEQ), LINEAGE_COLUMN
        )
        return scan_reports(self.inputs.lines if lines is None else lines, files, self.spec, added=next(iter(self.added), None))

    def _conform(self, raw: DataFrame) -> DataFrame:
        typed = conform_to_schema(raw, self.spec, keep=["file", "line_no", "table_name", SEQ, *self.added])
        return self.transform(typed).withColumn(UNIT_JOB, F.col(LINEAGE_COLUMN))

    @cached_property
    def source(self) -> DataFrame:
        """Typed report rows of every loadable job, with destination and order.

        Columns: file, line_no, table_name, _seq, schema columns and _unit_job.
        """
        return materialize(self._conform(self.raw_rows()), f"{self.workspace}/source")

    def checked_source(self, allowed: str = "") -> DataFrame:
        """The rows of ``source`` with their ``violations``, read, cast and checked in one pass.

        ``text`` has the report's own cells of rows with a violation, and is NULL for others.
        """
        checked = with_violations(self.raw_rows(), self.spec, allowed)
        kept = ["file", "line_no", "table_name", SEQ, *self.added, "violations"]
        text = F.when(F.size("violations") > 0, F.struct(*self.spec.report_columns)).alias("text")
        typed = [F.col(f"_t_{c}" if f"_t_{c}" in checked.columns else c).alias(c) for c in self.spec.columns]
        rows = self.transform(checked.select(*kept, text, *typed)).withColumn(UNIT_JOB, F.col(LINEAGE_COLUMN))
        return materialize(rows, f"{self.workspace}/checked_source")

    def source_for(self, jobs: DataFrame, label: str, lines: DataFrame | None = None) -> DataFrame:
        """Typed rows of only the given jobs (an ``id`` column), parsed afresh from all lines or from ``lines``."""
        return materialize(self._conform(self.raw_rows(jobs, lines)), f"{self.workspace}/{label}/source")

    def lines_by_batch(self, jobs: DataFrame) -> DataFrame:
        """The report lines of ``jobs`` (``id`` and a number ``_batch``), unparsed, in a folder for each batch.

        Reading one batch with a filter on ``_batch`` touches no line of the others.
        """
        batch = jobs.select(F.col("id").alias(LINEAGE_COLUMN), "_batch")
        files = job_report_files(self.inputs.events, self.spec).join(batch, LINEAGE_COLUMN).select("file", "_batch")
        lines = self.inputs.lines.where(F.col("file").endswith(self.spec.suffix)).select("file", "line_no", "text")
        found, path = lines.join(files.hint("shuffle_hash"), "file"), f"{self.workspace}/lines"
        found.write.partitionBy("_batch").parquet(path)
        return self.spark.read.schema(found.schema).parquet(path)

    def target(self, empty: bool = False) -> DataFrame:
        """Starting tables: the given rows, else what the catalog holds (none when rebuilding)."""
        if empty:
            return self.spark.createDataFrame([], self._frame_schema())
        if self.inputs.current is None:
            return self.store.read([r[0] for r in self.loadable.select("table_name").distinct().collect()])
        return self.inputs.current.select("table_name", *self.table.columns)

    def _frame_schema(self):
        from reportflow.spec import table_schema

        return table_schema(self.table)

    # ---- units -------------------------------------------------------------------
    def job_units(self) -> DataFrame:
        """One unit per loadable job, in order of its last delivery."""
        return self.loadable.select(
            "table_name", F.col("id").alias(UNIT), F.col("id").alias(UNIT_JOB), SEQ
        )

    def delivery_units(self) -> DataFrame:
        """One unit per distinct delivery of a loadable job, in arrival order."""
        d = deliveries(self.inputs.events).select("id", "delivery_id", "received_at")
        return d.join(self.loadable.select("id", "table_name"), "id").select(
            "table_name",
            F.col("delivery_id").cast("string").alias(UNIT),
            F.col("id").alias(UNIT_JOB),
            F.struct("received_at", "delivery_id").alias(SEQ),
        )

    # ---- merging -----------------------------------------------------------------
    def apply(
        self,
        units: DataFrame,
        key: list[str] | None = None,
        update: bool | None = None,
        source: DataFrame | None = None,
        target: DataFrame | None = None,
        label: str = "merge",
    ) -> MergeOutcome:
        key = list(key or self.spec.key)
        update = self.spec.update if update is None else update
        src = self.source if source is None else source
        tgt = self.target() if target is None else target
        return apply_units(
            src.select("table_name", UNIT_JOB, *self.table.columns),
            tgt,
            units,
            key,
            self.table.columns,
            f"{self.workspace}/{label}",
            update=update,
        )

    # ---- publishing --------------------------------------------------------------
    def publish(
        self, outcome: MergeOutcome, start: DataFrame | None = None, commit: Callable[[list[tuple[str, str]]], None] | None = None
    ) -> DataFrame:
        """Write the tables that an applied job changes and return the rows of all tables.

        Destinations of loadable jobs are created empty when absent. Tables without an
        applied job are neither written nor repointed; their rows are those of ``start``.
        ``commit`` is called between writing and repointing, with tables and folders.
        """
        start = self.target() if start is None else start
        changed = outcome.units.where("applied").select("table_name").distinct()
        names = [r[0] for r in changed.collect()]
        # Broadcast, or all rows of all tables would be shuffled by table for this alone.
        only = small_side(self.spark.createDataFrame([(n,) for n in names], "table_name string"))
        absent = self.loadable.select("table_name").distinct().join(start.select("table_name"), "table_name", "left_anti")
        self.store.ensure([r[0] for r in absent.collect()])
        written = self.store.write(outcome.rows.join(only, "table_name", "left_semi"), names, commit)
        return written.unionByName(start.join(only, "table_name", "left_anti"))

    def rejections(self, outcome: MergeOutcome) -> DataFrame:
        """Jobs rejected before merging or by a merge conflict, with a reason."""
        before = self.job_status.where(F.col("load_status") != "loadable").select(
            "id", "table_name", F.col("load_status").alias("reason")
        )
        conflicts = (
            outcome.units.where(~F.col("applied"))
            .select(F.col(UNIT_JOB).alias("id"), "table_name")
            .distinct()
            .withColumn("reason", F.lit("conflict"))
        )
        return before.unionByName(conflicts)

    def record_rejections(self, outcome: MergeOutcome, label: str = "rejected_jobs") -> str:
        path = f"{self.workspace}/{label}"
        self.rejections(outcome).write.parquet(path)
        return path


def only_columns(spec: ReportSpec, *columns: str) -> Callable[[DataFrame], DataFrame]:
    """A row transformation for reports on an import that need few ``columns``.

    The merge key and the job id stay; all other columns are neither cast nor stored.
    """
    unused = [c for c in spec.columns if c not in (*spec.key, LINEAGE_COLUMN, *columns)]
    return lambda rows: rows.drop(*unused)


def merge_once_per_job(run: ImportRun, key: list[str] | None = None, empty_start: bool = False) -> MergeOutcome:
    """The tables after every loadable job is applied once, in order of its last delivery.

    Nothing is published: reports on an import use this and leave users' tables alone.
    """
    return run.apply(run.job_units(), key=key, target=run.target(empty=empty_start), label="jobs")


def import_once_per_job(run: ImportRun, key: list[str] | None = None, empty_start: bool = False) -> tuple[DataFrame, MergeOutcome]:
    """Apply every loadable job once, in order of its last delivery, and publish."""
    outcome = merge_once_per_job(run, key, empty_start)
    run.record_rejections(outcome)
    return run.publish(outcome, start=run.target(empty=empty_start)), outcome

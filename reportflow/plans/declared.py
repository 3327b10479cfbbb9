"""Running all importers of a registry at once, each with the report layout that it declares.

An entry serves an image, or one version of it, and says which files are its reports, how they
are laid out and how their rows are merged. All reports are read in one pass: a small table of
files holds, for each one, where its header has the columns of its importer. The rows are
stored with their cells in the importer's order, and each importer then casts and merges its
own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions.casts import cast_column
from reportflow.functions.text import _regex_literal, clean_cell, split_cells
from reportflow.operators.conditions import Condition, insert_in_order, merge_in_order
from reportflow.operators.jobs import VALID_TABLE
from reportflow.operators.sequence import SEQ, UNIT, UNIT_JOB, apply_units
from reportflow.runtime import materialize, new_workspace, small_side
from reportflow.sources.events import latest_delivery_per_job
from reportflow.sources.tables import TableStore
from reportflow.spec import LINEAGE_COLUMN

ANY_VERSION = "*"
_EQUALITY = re.compile(r"\s*target\.(\w+)\s*(=|<=>)\s*source\.(\w+)\s*", re.I)


@dataclass(frozen=True)
class DeclaredImporter:
    """One registry entry: its reports' layout, and how it merges them."""

    name: str
    suffix: str
    separator: str
    schema: T.StructType
    condition: Condition
    update: bool

    @classmethod
    def from_meta(cls, name: str, meta: dict[str, str]) -> DeclaredImporter:
        missing = [k for k in ("deltatable", "file_suffix", "separator", "schema", "merge_condition", "update") if not meta.get(k)]
        if missing:
            raise ValueError(f"importer {name} lacks {', '.join(missing)}")
        schema = T.StructType.fromDDL(meta["schema"])
        return cls(name, meta["file_suffix"], meta["separator"], schema, Condition(meta["merge_condition"]), meta["update"].strip().lower() == "true")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def report_columns(self) -> list[str]:
        return [c for c in self.columns if c != LINEAGE_COLUMN]

    @property
    def key(self) -> list[tuple[str, bool]] | None:
        """The columns that must be equal and whether two NULLs are, if the condition says no more."""
        parts = [_EQUALITY.fullmatch(p) for p in re.split(r"\sand\s", self.condition.sql, flags=re.I)]
        same = all(p and p[1] == p[3] and p[1] in self.columns for p in parts)
        return [(p[1], p[2] == "<=>") for p in parts] if same and not self.condition.overlap else None


class DeclaredRun:
    """One run of the importers in ``registry`` over an event log.

    ``registry``: ``name``, ``image``, ``image_digest`` (``*`` for all versions without an entry
    of their own) and ``importer_meta``. ``lines``: ``file``, ``line_no`` and ``text`` of all
    reports. A job changes nothing if it has no entry, no report with lines or no valid
    destination, or if one of its reports lacks a declared column. With ``only``, just the
    importer of that name runs, for the jobs that are its own.
    """

    def __init__(self, events: DataFrame, lines: DataFrame, registry: DataFrame, scope: str = "", only: str | None = None):
        self.spark: SparkSession = events.sparkSession
        self.events, self.lines, self.registry, self.scope = events, lines, registry, scope
        self.only = only
        self.workspace = new_workspace(self.spark, "declared")

    @cached_property
    def importers(self) -> list[DeclaredImporter]:
        return [DeclaredImporter.from_meta(r["name"], dict(r["importer_meta"])) for r in self.registry.collect() if self.only in (None, r["name"])]

    @cached_property
    def jobs(self) -> DataFrame:
        """Each job with its last delivery's order, its importer and its destination."""
        entry = F.struct("name", F.element_at("importer_meta", F.lit("deltatable")).alias("table"))
        entries = small_side(self.registry.select("image", "image_digest", entry.alias("entry")))
        own = entries.withColumnRenamed("entry", "own")
        other = entries.where(F.col("image_digest") == ANY_VERSION).select("image", F.col("entry").alias("other"))
        jobs = latest_delivery_per_job(self.events).join(own, ["image", "image_digest"], "left").join(other, "image", "left")
        chosen = F.coalesce("own", "other")
        found = jobs.select(
            "id", F.struct("received_at", "delivery_id").alias(SEQ), chosen["name"].alias("importer"),
            F.when((F.col("namespace_prefix") != "") & (chosen["table"] != ""), F.concat("namespace_prefix", chosen["table"])).alias("table_name"),
        )
        return materialize(found, f"{self.workspace}/jobs")

    @cached_property
    def files(self) -> DataFrame:
        """Reports with lines: ``file``, ``id``, ``importer`` and ``places``, the columns' places in the header."""
        specs = [(i.name, i.suffix, i.separator, i.report_columns) for i in self.importers]
        specs = small_side(self.spark.createDataFrame(specs, "importer string, suffix string, separator string, columns array<string>"))
        named = self.events.select("id", F.explode("outputs.file").alias("file")).distinct().join(self.jobs.select("id", "importer"), "id")
        reports = named.join(specs, "importer").where(F.col("file").endswith(F.col("suffix")))
        reports = reports.groupBy("file").agg(F.min_by(F.struct("id", "importer", "separator", "columns"), "id").alias("r")).select("file", "r.*")
        heads = reports.join(self.lines.where("line_no = 1").select("file", F.col("text").alias("header")), "file")
        cells = reduce(lambda rest, x: F.when(F.col("separator") == x, F.split("header", _regex_literal(x), -1)).otherwise(rest), self.separators, F.array().cast("array<string>"))
        places = F.transform("columns", lambda c: F.array_position("cells", c).cast("int"))
        return materialize(heads.withColumn("cells", cells).select("file", "id", "importer", "separator", places.alias("places")), f"{self.workspace}/files")

    @property
    def separators(self) -> list[str]:
        return sorted({i.separator for i in self.importers})

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each job with an importer: ``reason`` it can't be loaded, else NULL."""
        reports = self.files.groupBy("id").agg(F.max(F.array_contains("places", 0)).alias("lacks"))
        reason = (
            F.when(F.col("lacks").isNull(), "no_reports").when(F.col("table_name").isNull(), "no_table")
            .when(~F.col("table_name").rlike(VALID_TABLE), "bad_table").when(F.col("lacks"), "missing_columns")
        )
        return materialize(self.jobs.where("importer is not null").join(reports, "id", "left").withColumn("reason", reason).drop("lacks"), f"{self.workspace}/outcomes")

    @cached_property
    def cells(self) -> DataFrame:
        """All rows of all loadable jobs in one pass: ``importer``, ``table_name``, ``id``, ``_seq`` and ``values``."""
        jobs = self.outcomes.where("reason is null").select("id", "table_name", SEQ)
        files = self.files.join(jobs, "id")
        filled = F.when(F.col("separator") == ",", F.col("text") != "").otherwise(F.col("text").rlike(r"[^\x00-\x20]"))
        rows = self.lines.where("line_no > 1").join(files, "file").where(filled)
        split = reduce(lambda rest, x: F.when(F.col("separator") == x, split_cells(F.col("text"), x, x == ",")).otherwise(rest), self.separators, F.array().cast("array<string>"))
        values = F.transform("places", lambda p: clean_cell(F.try_element_at("split", p)))
        return materialize(rows.withColumn("split", split).select("importer", "table_name", "id", SEQ, values.alias("values")), f"{self.workspace}/rows")

    def source(self, importer: DeclaredImporter) -> DataFrame:
        """An importer's rows, cast to its schema."""
        at = {c: i for i, c in enumerate(importer.report_columns)}
        typed = [
            F.col("id").alias(f.name) if f.name == LINEAGE_COLUMN else cast_column(F.get("values", F.lit(at[f.name])), f.dataType).alias(f.name)
            for f in importer.schema.fields
        ]
        return self.cells.where(F.col("importer") == importer.name).select("table_name", F.col("id").alias(UNIT_JOB), SEQ, *typed)

    def merge(self, importer: DeclaredImporter, start: DataFrame) -> tuple[DataFrame, DataFrame]:
        """An importer's tables after its jobs, from the rows of ``start``, and the ids it refused."""
        path, source = f"{self.workspace}/{importer.name}", self.source(importer)
        jobs = self.outcomes.where((F.col("importer") == importer.name) & F.col("reason").isNull())
        if importer.key is None and not importer.update:
            added = insert_in_order(source, start, importer.columns, importer.condition, path)
            return start.unionByName(added), jobs.select("id").limit(0)
        if importer.key is None:
            rows, refused = merge_in_order(source, start, importer.columns, importer.condition, path)
            return rows, jobs.join(refused, ["table_name", SEQ], "left_semi").select("id")
        # A struct is never NULL and equals another one with NULL in it.
        keys = {f"_key{i}": F.struct(c) if safe else F.col(c) for i, (c, safe) in enumerate(importer.key)}
        units = jobs.select("table_name", F.col("id").alias(UNIT), F.col("id").alias(UNIT_JOB), SEQ)
        merged = apply_units(source.withColumns(keys), start.withColumns(keys), units, list(keys), [*importer.columns, *keys], path, importer.update)
        return merged.rows.drop(*keys), merged.units.where("not applied").select(F.col(UNIT_JOB).alias("id"))

    def run(self, current: DataFrame | None = None) -> DataFrame:
        """Run every importer and store its tables; returns the rows of all tables.

        Tables start as ``current`` (``table_name`` and their columns) has them. A destination
        whose rows there have other columns than its importer declares is an error. Columns
        that a table lacks are NULL; names that differ in case only are one column. Refused
        jobs are listed in the run's workspace, with the reason.
        """
        parts, refused = [], self.outcomes.where("reason is not null").select("id", "table_name", "reason")
        names = self.outcomes.where("reason is null").select("importer", "table_name").distinct().collect()
        rest = current
        for importer in self.importers:
            own = [r["table_name"] for r in names if r["importer"] == importer.name]
            tables = small_side(self.spark.createDataFrame([(n,) for n in own], "table_name string"))
            start = self._start(importer, current, tables)
            rows, conflicts = self.merge(importer, start)
            refused = refused.unionByName(self.outcomes.join(conflicts, "id", "left_semi").select("id", "table_name", F.lit("conflict").alias("reason")))
            store = TableStore(self.spark, f"{self.workspace}/tables/{importer.name}", importer.schema, self.scope)
            parts.append(store.write(rows, own))
            rest = rest.join(tables, "table_name", "left_anti") if rest is not None else None
        refused.write.parquet(f"{self.workspace}/rejected_jobs")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*parts, *([rest] if rest is not None else [])])

    def _start(self, importer: DeclaredImporter, current: DataFrame | None, tables: DataFrame) -> DataFrame:
        schema = T.StructType([T.StructField("table_name", T.StringType()), *importer.schema.fields])
        held = current.join(tables, "table_name", "left_semi") if current is not None else None
        have = {f.name: f.dataType for f in current.schema.fields} if current is not None else {}
        wrong = [f.name for f in schema.fields if have.get(f.name) != f.dataType] + [c for c in have if c not in schema.fieldNames()]
        if held is None or wrong and held.isEmpty():
            return self.spark.createDataFrame([], schema)
        if wrong:
            raise ValueError(f"tables of importer {importer.name} have other columns: {', '.join(wrong)}")
        return held.select(*schema.fieldNames())

"""The input tables of an import run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Inputs:
    """Event log, report lines, current destination rows and the importer registry.

    ``events``: one row per stored delivery of a job-completion event.
    ``lines``: one row per line of each report file (file, line_no, text).
    ``current``: rows of the destination tables, with their table_name.
    ``importers`` and ``overrides``: registry specs and per-digest metadata.
    """

    spark: SparkSession
    events: DataFrame
    lines: DataFrame
    current: DataFrame
    importers: DataFrame
    overrides: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read the five tables from ``folder`` (``<name>.parquet`` each)."""

        def t(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(
            spark=spark,
            events=t("job_events"),
            lines=t("report_lines"),
            current=t("genome_quality"),
            importers=t("importers"),
            overrides=t("digest_overrides"),
        )

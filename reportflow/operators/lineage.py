"""Stamping report rows with their job, checking headers and casting to the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.functions.casts import cast_column
from reportflow.operators.jobs import job_report_files, select_job_outputs
from reportflow.sources.reports import file_headers, scan_reports
from reportflow.spec import LINEAGE_COLUMN, ReportSpec


def stamp_lineage(events: DataFrame, lines: DataFrame, spec: ReportSpec) -> DataFrame:
    """Report rows of the spec's jobs, each stamped with the id of the job listing its file.

    A file read by a redelivered job appears once; any cts_job_id column in a file
    is replaced by the stamp.
    """
    files = job_report_files(events, spec)
    rows = scan_reports(lines, files, spec)
    return rows.select(LINEAGE_COLUMN, "file", "line_no", *spec.report_columns)


def require_columns(events: DataFrame, lines: DataFrame, spec: ReportSpec) -> DataFrame:
    """(id, file, missing_column) for every selected file lacking a report column.

    Names compare exactly; extra columns are allowed. A selected file with no
    lines at all lacks every column.
    """
    sel = select_job_outputs(events, spec).where(F.col("file").isNotNull())
    heads = file_headers(lines, spec.separator).select("file", "header_cells")
    j = sel.join(heads, "file", "left")
    required = F.array(*[F.lit(c) for c in spec.report_columns])
    missing = F.when(F.col("header_cells").isNull(), required).otherwise(
        F.filter(required, lambda c: ~F.array_contains(F.col("header_cells"), c))
    )
    return j.select("id", "file", F.explode(missing).alias("missing_column"))


def conform_to_schema(stamped: DataFrame, spec: ReportSpec, keep: list[str] | None = None) -> DataFrame:
    """Cast stamped rows to the spec's schema; uncastable values become NULL.

    Output: the ``keep`` columns (default file, line_no), then the schema columns
    in schema order.
    """
    keep = ["file", "line_no"] if keep is None else keep
    typed = [cast_column(F.col(f.name), f.dataType).alias(f.name) for f in spec.schema.fields]
    return stamped.select(*keep, *typed)


# Ranks of a lineage with the prefixes that mark them.
RANKS = {"domain": "d__", "phylum": "p__", "class": "c__", "genus": "g__"}


def split_lineage(rows: DataFrame) -> DataFrame:
    """Replace ``lineage`` (``d__Bacteria; p__...``) by a column for each of ``RANKS``.

    Parts end at ``;`` and lose the spaces around them. The first part with a rank's prefix
    counts; an empty or absent one, and a NULL lineage, give NULL. Other parts are ignored.
    """
    parts = F.transform(F.split("lineage", ";"), lambda p: F.btrim(p, F.lit(" ")))

    def rank(prefix: str) -> Column:
        first = F.get(F.filter(parts, lambda p: p.startswith(prefix)), F.lit(0))
        return F.nullif(F.substring(first, len(prefix) + 1, 1 << 30), F.lit(""))

    others = rows.columns
    at = others.index("lineage")
    return rows.select(*others[:at], *(rank(p).alias(r) for r, p in RANKS.items()), *others[at + 1 :])

"""Reading report files as tables, each file's columns bound by its own header.

Report files arrive as lines (file, line_no, text). Line 1 is the header; every
later line that isn't blank is a data row whose cells bind by name to that file's header,
so files with reordered or extra columns load correctly. The header table (one row
per file) is joined to the data lines once, on ``file``; adaptive execution splits a
hot file's partition when one file holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.functions.text import _regex_literal, clean_cell, split_cells
from reportflow.spec import ReportSpec


def report_files(events: DataFrame, suffix: str) -> DataFrame:
    """Distinct manifest paths of any job that end in ``suffix``."""
    return (
        events.select(F.explode("outputs.file").alias("file"))
        .where(F.col("file").endswith(suffix))
        .distinct()
    )


def file_headers(lines: DataFrame, separator: str) -> DataFrame:
    """One row per file that has lines: its header text and header cells."""
    return lines.where(F.col("line_no") == 1).select(
        "file",
        F.col("text").alias("header"),
        F.split("text", _regex_literal(separator), -1).alias("header_cells"),
    )


def data_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Lines after the header that hold a row.

    Without quoting, a line of only spaces, tabs and control characters is blank.
    """
    filled = F.col("text") != "" if separator == "," else F.col("text").rlike(r"[^\x00-\x20]")
    return lines.where((F.col("line_no") > 1) & filled)


def _unknown_columns(spec: ReportSpec) -> Column:
    """Name and first place of the columns in a header that the spec's schema lacks."""
    names = F.array_distinct(F.filter("header_cells", lambda c: (c != "") & ~c.isin(spec.columns)))
    return F.transform(names, lambda c: F.struct(c.alias("name"), F.array_position("header_cells", c).cast("int").alias("place")))


def scan_reports(
    lines: DataFrame,
    files: DataFrame,
    spec: ReportSpec,
    columns: list[str] | None = None,
    added: str | None = None,
) -> DataFrame:
    """All data rows of the given files as strings, bound by header name.

    ``files`` has a ``file`` column and may carry more per-file columns (such as
    the job id), which are kept. Returns file, line_no, the carried columns and the
    requested report columns (default: the spec's report columns); a column the
    file's header lacks is NULL, as are empty cells and missing trailing cells.
    ``added`` names a map for the filled cells of all columns that the spec doesn't know.
    """
    columns = columns or spec.report_columns
    carried = [c for c in files.columns if c != "file"]
    # Other reports' lines go before the joins, not in them.
    lines = lines.where(F.col("file").endswith(spec.suffix))
    heads = file_headers(lines, spec.separator)
    # Header positions are resolved once per file, in the small per-file table.
    per_file = files.join(heads, "file").select(
        "file",
        *carried,
        *[F.array_position("header_cells", F.lit(c)).cast("int").alias(f"_i{k}") for k, c in enumerate(columns)],
        *([_unknown_columns(spec).alias("_added")] if added else []),
    )
    data = data_lines(lines, spec.separator).select("file", "line_no", "text")
    # Hashing the few rows of files spares sorting all lines by their path.
    rows = data.join(per_file.hint("shuffle_hash"), "file").select(
        "file",
        "line_no",
        *carried,
        # All at once: the code for fifteen columns apart is too long for the JVM to compile.
        F.transform(split_cells(F.col("text"), spec.separator, spec.quoted_fields), clean_cell).alias("_cells"),
        *[f"_i{k}" for k in range(len(columns))],
        *(["_added"] if added else []),
    )
    others = F.transform("_added", lambda c: F.struct(c["name"], F.try_element_at("_cells", c["place"]).alias("cell")))
    filled = F.map_from_entries(F.filter(others, lambda c: c["cell"].isNotNull()))
    return rows.select(
        "file",
        "line_no",
        *carried,
        *[
            F.when(F.col(f"_i{k}") > 0, F.try_element_at("_cells", F.col(f"_i{k}"))).alias(c)
            for k, c in enumerate(columns)
        ],
        *([filled.alias(added)] if added else []),
    )

"""Column validation: each check returns one row per violation instead of raising.

All checks are narrow projections followed by an ``explode`` of the violations, so a
whole table is validated in one scan with no shuffle beyond de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions.casts import cast_column
from reportflow.functions.text import first_control_char, has_zone_designator, strip_white_space
from reportflow.spec import ReportSpec

EVENT_REQUIRED = [
    "id",
    "outputs",
    "namespace_prefix",
    "image",
    "image_digest",
    "input_file_count",
    "output_file_count",
    "completion_time",
]
SIZE_COLUMNS = ["Contig_N50", "Genome_Size", "Total_Coding_Sequences", "Total_Contigs", "Max_Contig_Length"]


def falsy(c: Column, dtype: T.DataType) -> Column:
    """True for NULL and for the type's empty value: '', 0, false, empty array or map."""
    if isinstance(dtype, T.StringType):
        empty = F.char_length(c) == 0
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        empty = F.size(c) == 0
    elif isinstance(dtype, T.BooleanType):
        empty = ~c
    elif isinstance(dtype, T.NumericType):
        empty = c == 0
    else:
        empty = F.lit(False)
    return c.isNull() | empty


def _explode_violations(df: DataFrame, keep: list[str], items: list[Column]) -> DataFrame:
    """One row per item whose ``bad`` flag is set; the others make no rows."""
    return df.select(*keep, F.explode(F.filter(F.array(*items), lambda v: v["bad"])).alias("_v")).select(*keep, "_v.*").drop("bad")


def check_required(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """(keep..., column, message) for every NULL or falsy value of ``columns``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    items = [
        F.struct(
            falsy(F.col(c), types[c]).alias("bad"),
            F.lit(c).alias("column"),
            F.lit(f"{c} is required").alias("message"),
        )
        for c in columns
    ]
    return _explode_violations(df, keep, items)


def check_event_fields(events: DataFrame) -> DataFrame:
    """Missing or falsy event fields, one row per (delivery_id, column)."""
    v = check_required(events, EVENT_REQUIRED, ["delivery_id", "id"])
    return v.dropDuplicates(["delivery_id", "column"])


def check_tz_aware(events: DataFrame, column: str = "completion_time") -> DataFrame:
    """Deliveries whose time text is missing, unparsable or has no zone designator."""
    c = F.col(column)
    msg = F.when(c.isNull(), F.lit(f"{column} is required")).when(
        ~has_zone_designator(c), F.lit(f"{column} must be a timezone aware datetime")
    )
    return (
        events.select("delivery_id", "id", column, msg.alias("message"))
        .where(F.col("message").isNotNull())
        .dropDuplicates(["delivery_id"])
    )


def check_string(rows: DataFrame, column: str = "Name", keep: list[str] | None = None) -> DataFrame:
    """Each row's value stripped of surrounding white space, with a message when blank."""
    keep = ["file", "line_no"] if keep is None else keep
    stripped = strip_white_space(F.col(column))
    return rows.select(
        *keep,
        F.col(column),
        stripped.alias("stripped"),
        F.when(stripped.isNull(), F.lit(f"{column} is required")).alias("message"),
    )


def check_minimum(typed: DataFrame, columns: list[str], minimum: int = 1, keep: list[str] | None = None) -> DataFrame:
    """(keep..., column, value, message) for NULL values and values below ``minimum`` (inclusive bound)."""
    keep = ["file", "line_no"] if keep is None else keep
    items = []
    for c in columns:
        v = F.col(c)
        msg = F.when(v.isNull(), F.lit(f"{c} is required")).when(
            v < minimum, F.lit(f"{c} must be >= {minimum}")
        )
        items.append(
            F.struct(
                msg.isNotNull().alias("bad"),
                F.lit(c).alias("column"),
                v.cast("int").alias("value"),
                msg.alias("message"),
            )
        )
    return _explode_violations(typed, keep, items)


def control_positions(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = ["file", "line_no"] if keep is None else keep
    return rows.select(
        *keep,
        first_control_char(F.col("Name")).alias("name_pos"),
        first_control_char(F.col("Additional_Notes")).alias("notes_pos"),
    )


def lost_casts(stamped: DataFrame, spec: ReportSpec, keep: list[str] | None = None) -> DataFrame:
    """Cells whose text is non-NULL but whose cast to the column type is NULL."""
    keep = ["file", "line_no", "cts_job_id"] if keep is None else keep
    items = []
    for f in spec.schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        raw = F.col(f.name)
        items.append(
            F.struct(
                (raw.isNotNull() & cast_column(raw, f.dataType).isNull()).alias("bad"),
                F.lit(f.name).alias("column"),
                raw.alias("raw"),
            )
        )
    return _explode_violations(stamped, keep, items)


def with_violations(rows: DataFrame, spec: ReportSpec, allowed: str = "") -> DataFrame:
    """``rows`` of text with each number also cast, as ``_t_<column>``, and an array ``violations``.

    The checks are blank names, size minimums, lost casts and control characters; those in
    ``allowed`` are no violation. Each violation has column, rule and message.
    """
    numeric = {f.name: f.dataType for f in spec.schema.fields if not isinstance(f.dataType, T.StringType)}
    cast = rows.select("*", *[cast_column(F.col(c), t).alias(f"_t_{c}") for c, t in numeric.items()])
    items = []
    name_stripped = strip_white_space(F.col("Name"))
    items.append(_violation(name_stripped.isNull(), "Name", "name", F.lit("Name is required")))
    for c in SIZE_COLUMNS:
        v = F.col(f"_t_{c}")
        msg = F.when(v.isNull(), F.lit(f"{c} is required")).when(v < 1, F.lit(f"{c} must be >= 1"))
        items.append(_violation(msg.isNotNull(), c, "minimum", msg))
    for c in numeric:
        raw = F.col(c)
        lost = raw.isNotNull() & F.col(f"_t_{c}").isNull()
        items.append(_violation(lost, c, "cast", F.concat(F.lit("cannot cast "), raw)))
    for c in ("Name", "Additional_Notes"):
        pos = first_control_char(F.col(c), allowed)
        items.append(
            _violation(
                F.coalesce(pos >= 0, F.lit(False)),
                c,
                "control",
                F.concat(F.lit("control character at "), pos.cast("string")),
            )
        )
    found = F.filter(F.array(*items), lambda v: v["bad"])
    return cast.withColumn("violations", F.transform(found, lambda v: v.dropFields("bad")))


def validate_report_rows(stamped: DataFrame, spec: ReportSpec, allowed: str = "") -> DataFrame:
    """All row checks of ``with_violations`` in one pass, with a row for each violation.

    Output: file, line_no, cts_job_id, column, rule, message.
    """
    keep = ["file", "line_no", "cts_job_id"]
    checked = with_violations(stamped, spec, allowed)
    return checked.select(*keep, F.explode("violations").alias("_v")).select(*keep, "_v.*")


def _violation(bad: Column, column: str, rule: str, message: Column) -> Column:
    return F.struct(
        F.coalesce(bad, F.lit(False)).alias("bad"),
        F.lit(column).alias("column"),
        F.lit(rule).alias("rule"),
        message.alias("message"),
    )

"""Comparing two multi-table frames by (table_name, key) with a float tolerance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reportflow.runtime import materialize, new_workspace, small_side

REL_TOL = 1e-6
ABS_TOL = 1e-12


def values_equal(a: Column, b: Column, dtype: T.DataType, rel: float = REL_TOL, abs_: float = ABS_TOL) -> Column:
    """Equal when both NULL, or both non-NULL and equal; floats within the tolerance.

    NaN equals nothing, not even NaN; an infinity equals only the same infinity.
    """
    both_null = a.isNull() & b.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        x, y = a.cast("double"), b.cast("double")
        finite = ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
        close = F.abs(x - y) <= F.greatest(F.lit(rel) * F.greatest(F.abs(x), F.abs(y)), F.lit(abs_))
        infinite_same = ~F.isnan(x) & ~F.isnan(y) & ~finite & (x == y)
        value_eq = (finite & close) | infinite_same
    else:
        value_eq = a == b
    return both_null | F.coalesce(a.isNotNull() & b.isNotNull() & value_eq, F.lit(False))


def in_ranges(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` sorted over all tasks, with the number of the task's range as ``_range``.

    Equal rows may lie in several neighbouring ranges.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    ranges = numbered.repartitionByRange(*[F.col(c).asc_nulls_first() for c in by], "_row")
    return ranges.withColumn("_range", F.spark_partition_id()).drop("_row")


def ranked_rows(rows: DataFrame, groups: list[str], order: list[str], rank: str) -> DataFrame:
    """``rows`` with their place, from 1, among those of equal ``groups`` sorted by ``order``.

    NULL is a group of its own and sorts first. Rows are sorted over all tasks in ranges, and a
    group that goes on in the next range is counted on from there, so one group with most of the
    rows is spread as well, even if all its rows are equal.
    """
    # Written, as another run of the same plan may draw the ranges elsewhere.
    ranges = materialize(in_ranges(rows, [*groups, *order]), new_workspace(rows.sparkSession, "ranks"))
    sizes = ranges.groupBy("_range", *groups).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*groups).orderBy("_range")) - F.col("_size")
    # At most one group of each range began in an earlier one.
    begun = sizes.withColumn("_before", before).where("_before > 0").select(*[F.col(c).alias(f"_begun_{c}") for c in ["_range", *groups]], "_before")
    same = F.lit(True)
    for c in ["_range", *groups]:
        same &= F.col(c).eqNullSafe(F.col(f"_begun_{c}"))
    inside = F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    placed = ranges.withColumn("_inside", inside).join(small_side(begun), same, "left")
    return placed.select(*rows.columns, (F.col("_inside") + F.coalesce("_before", F.lit(0))).alias(rank))


def diff_tables(left: DataFrame, right: DataFrame, key: str = "Name", table: str = "table_name") -> DataFrame:
    """One row per (table, key) whose rows differ between ``left`` and ``right``.

    NULL keys form one group per table. status is 'left_only', 'right_only' or
    'different' (row counts differ, or after sorting each side's rows by all
    columns some pair differs). One aggregation settles all keys but those with
    the same number of rows, two or more, on both sides; only these are ranked.
    """
    cols = [c for c in left.columns if c != table]
    types = {f.name: f.dataType for f in left.schema.fields}
    workspace = new_workspace(left.sparkSession, "diff")
    sides = left.withColumn("_left", F.lit(True)).unionByName(right.select(*left.columns).withColumn("_left", F.lit(False)))
    sides = materialize(sides, f"{workspace}/rows")
    # Rows without a table equal no others, and those on the left count under no key.
    group = F.when(F.col(table).isNotNull() | ~F.col("_left"), F.col(key)).alias(key)
    row = F.struct(*cols)
    keys = sides.groupBy(table, group).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
        F.first(F.when(F.col("_left"), row), ignorenulls=True).alias("_l"),
        F.first(F.when(~F.col("_left"), row), ignorenulls=True).alias("_r"),
    )
    same = F.col(table).isNotNull()
    for c in cols:
        same = same & values_equal(F.col("_l")[c], F.col("_r")[c], types[c])
    status = (
        F.when(F.col("right_rows") == 0, "left_only")
        .when(F.col("left_rows") == 0, "right_only")
        .when((F.col("left_rows") != F.col("right_rows")) | F.col(table).isNull(), "different")
        .when(F.col("left_rows") > 1, "several")
        .when(~same, "different")
    )
    found = keys.select(table, key, status.alias("status"), "left_rows", "right_rows").where("status is not null")
    found = materialize(found, f"{workspace}/keys")
    several = small_side(found.where("status = 'several'").select(F.col(table).alias("_table"), F.col(key).alias("_key")))
    rest = sides.join(several, (F.col(table) == F.col("_table")) & F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    ranked = _diff_by_rank(*(rest.where(side).select(*left.columns) for side in ("_left", "not _left")), key, table)
    return found.where("status != 'several'").unionByName(ranked)


def _diff_by_rank(left: DataFrame, right: DataFrame, key: str, table: str) -> DataFrame:
    """``diff_tables`` for keys with several rows.

    Rows are paired by their rank within the key, so no row meets all others of its key, and
    a key with most of the rows is spread over many tasks.
    """
    cols = [c for c in left.columns if c != table]
    types = {f.name: f.dataType for f in left.schema.fields}
    lr = ranked_rows(left, [table, key], cols, "_r")
    rr = ranked_rows(right.select(*left.columns), [table, key], cols, "_r")
    l_ = lr.select(*[F.col(c).alias(f"l_{c}") for c in lr.columns])
    r_ = rr.select(*[F.col(c).alias(f"r_{c}") for c in rr.columns])
    cond = (
        (F.col(f"l_{table}") == F.col(f"r_{table}"))
        & F.col(f"l_{key}").eqNullSafe(F.col(f"r_{key}"))
        & (F.col("l__r") == F.col("r__r"))
    )
    j = l_.join(r_, cond, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & values_equal(F.col(f"l_{c}"), F.col(f"r_{c}"), types[c])
    j = j.select(
        F.coalesce(F.col(f"l_{table}"), F.col(f"r_{table}")).alias(table),
        F.when(F.col(f"l_{table}").isNotNull(), F.col(f"l_{key}")).otherwise(F.col(f"r_{key}")).alias(key),
        F.col("l__r").isNotNull().cast("int").alias("_l"),
        F.col("r__r").isNotNull().cast("int").alias("_rr"),
        (F.col("l__r").isNotNull() & F.col("r__r").isNotNull() & same).alias("_same"),
    )
    g = j.groupBy(table, key).agg(
        F.sum("_l").cast("bigint").alias("left_rows"),
        F.sum("_rr").cast("bigint").alias("right_rows"),
        F.min(F.col("_same").cast("int")).alias("_all_same"),
    )
    status = (
        F.when(F.col("right_rows") == 0, "left_only")
        .when(F.col("left_rows") == 0, "right_only")
        .when(F.col("_all_same") == 0, "different")
    )
    return g.select(table, key, status.alias("status"), "left_rows", "right_rows").where(
        F.col("status").isNotNull()
    )

"""Merging under any condition that a caller states in SQL.

The condition is a predicate on a target and a source row of one table, under names that the
caller chooses. Spark takes the equalities in it as join keys. Where a condition says that
two intervals overlap, ``Overlap`` names their ends, and rows meet only in cells of the number
line that both touch. Rows are told apart by a number, so equal rows stay apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.runtime import materialize

T_NAME, ROW, SEQ = "table_name", "_row", "_seq"
# Cells of each level are 2^4 times as wide as those of the level below.
_BITS = 4


@dataclass(frozen=True)
class Overlap:
    """Columns with the two ends of a target row's and a source row's interval, in any order.

    To be given only with a condition under which rows match only if their intervals touch.
    """

    target: tuple[str, str]
    source: tuple[str, str]


@dataclass(frozen=True)
class Condition:
    """When a source row matches a target row of the same table."""

    sql: str
    target: str = "target"
    source: str = "source"
    overlap: Overlap | None = None

    def __post_init__(self):
        for name, value in (("condition", self.sql), ("target name", self.target), ("source name", self.source)):
            if not value or not value.strip():
                raise ValueError(f"{name} is required")


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with a number for each, stored so that it stays the same."""
    return materialize(rows.withColumn(ROW, F.monotonically_increasing_id()), path)


def _measured(rows: DataFrame, ends: tuple[str, str]) -> DataFrame:
    """Rows with both ends, and the level at which their interval touches two cells at most."""
    low, high = (f(*(F.col(c).cast("bigint") for c in ends)) for f in (F.least, F.greatest))
    complete = rows.where(" and ".join(f"`{c}` is not null" for c in ends)).withColumns({"_low": low, "_high": high})
    own = F.ceil(F.length(F.regexp_replace(F.bin(F.col("_high") - F.col("_low")), "^0", "")) / _BITS).cast("int")
    return complete.withColumn("_first", own)


def _in_cells(measured: DataFrame, top: int) -> DataFrame:
    """Each row at the level of its length (``_own``) and all above it, in the cells it touches."""
    levels = measured.withColumn("_level", F.explode(F.sequence("_first", F.lit(top))))
    cells = F.array_distinct(F.array(*(_cell(F.col(c), F.col("_level")) for c in ("_low", "_high"))))
    return levels.withColumns({"_cell": F.explode(cells), "_own": F.col("_level") == F.col("_first")})


def _cell(place: Column, level: Column) -> Column:
    return F.call_function("shiftright", place, level * _BITS)


def matches(source: DataFrame, target: DataFrame, condition: Condition) -> DataFrame:
    """Numbers of the target and source rows that match: ``t`` and ``s``, each pair once."""
    t, s, over = condition.target, condition.source, condition.overlap
    fits = (F.col(f"{t}.{T_NAME}") == F.col(f"{s}.{T_NAME}")) & F.expr(condition.sql)
    pair = [F.col(f"{t}.{ROW}").alias("t"), F.col(f"{s}.{ROW}").alias("s")]
    if over is None:
        return target.alias(t).join(source.alias(s), fits).select(*pair)
    target, source = _measured(target, over.target), _measured(source, over.source)
    top = target.select("_first").union(source.select("_first")).agg(F.max("_first")).first()[0] or 0
    target, source = _in_cells(target, top), _in_cells(source, top)
    same = (F.col(f"{t}._level") == F.col(f"{s}._level")) & (F.col(f"{t}._cell") == F.col(f"{s}._cell"))
    # Two intervals may share two cells; they count in that where the later one begins.
    begin = _cell(F.greatest(f"{t}._low", f"{s}._low"), F.col(f"{t}._level")) == F.col(f"{t}._cell")
    # The longer of two rows is at its own level; short ones don't meet each other in wide cells.
    long_targets = target.where("_own").alias(t).join(source.alias(s), fits & same & begin).select(*pair)
    long_sources = target.where("not _own").alias(t).join(source.where("_own").alias(s), fits & same & begin).select(*pair)
    return long_targets.union(long_sources)


@dataclass
class ConditionalMerge:
    """The tables after a merge, the rows it added, and the tables it left alone because of conflicts."""

    rows: DataFrame
    added: DataFrame
    refused: DataFrame


def conflicts(source: DataFrame, target: DataFrame, condition: Condition, path: str) -> DataFrame:
    """Target rows that two or more source rows match, with their number (``source_rows``)."""
    s, t = numbered(source, f"{path}/source"), numbered(target, f"{path}/target")
    counts = matches(s, t, condition).groupBy(F.col("t").alias(ROW)).agg(F.count("*").alias("source_rows")).where("source_rows > 1")
    return t.join(counts, ROW).drop(ROW)


def merge_under(source: DataFrame, target: DataFrame, columns: list[str], condition: Condition, path: str, update: bool = True) -> ConditionalMerge:
    """Merge each table's source rows into it under ``condition``.

    Source rows without a match are added. With ``update``, matched target rows are replaced
    whole, but a table stays as it is if one of them has two matches or more; without it,
    matched rows stay.
    """
    cols = [T_NAME, *columns]
    s, t = numbered(source.select(*cols), f"{path}/source"), numbered(target.select(*cols), f"{path}/target")
    pairs = materialize(matches(s, t, condition), f"{path}/pairs")
    added = s.join(pairs.select(F.col("s").alias(ROW)).distinct(), ROW, "left_anti").select(*cols)
    if not update:
        return ConditionalMerge(t.select(*cols).unionByName(added), added, t.select(T_NAME).limit(0))
    found = pairs.groupBy(F.col("t").alias(ROW)).agg(F.count("*").alias("n"), F.min("s").alias("s"))
    refused = materialize(t.join(found.where("n > 1"), ROW, "left_semi").select(T_NAME).distinct(), f"{path}/refused")
    new = found.join(s.withColumnRenamed(ROW, "s"), "s").join(refused, T_NAME, "left_anti")
    kept = t.join(new.select(ROW), ROW, "left_anti").select(*cols)
    added = added.join(refused, T_NAME, "left_anti")
    return ConditionalMerge(kept.unionByName(new.select(*cols)).unionByName(added), added, refused)


def insert_in_order(source: DataFrame, target: DataFrame, columns: list[str], condition: Condition, path: str) -> DataFrame:
    """The source rows that jobs add one after another, each only where its table has no match yet.

    ``source`` has the order of its jobs in ``_seq``; rows of one job don't hinder each other.
    Whether a row is added depends on earlier ones that match it. So rows are settled in
    rounds: one goes as soon as an added row matches it, and stays once all its earlier
    matches are gone. Each round settles the first open row of every table at least.
    """
    cols = [T_NAME, *columns]
    s, t = numbered(source.select(*cols, SEQ), f"{path}/source"), numbered(target.select(*cols), f"{path}/target")
    taken = matches(s, t, condition).select(F.col("s").alias(ROW)).distinct()
    free = materialize(s.join(taken, ROW, "left_anti"), f"{path}/free")
    order = free.select(F.col(ROW).alias("n"), SEQ)
    pairs = matches(free, free, condition).join(order.toDF("t", "before"), "t").join(order.toDF("s", "after"), "s").where("before < after")
    pairs = materialize(pairs.select("t", "s"), f"{path}/pairs")
    later = pairs.select(F.col("s").alias("n")).distinct().withColumn("late", F.lit(True))
    # added: True or False, NULL while open. Only rows with a match are in it.
    state = pairs.select(F.explode(F.array("t", "s")).alias("n")).distinct().join(later, "n", "left").select("n", F.when(F.col("late").isNull(), True).alias("added"))
    state, turn = materialize(state, f"{path}/state0"), 0
    while not state.where("added is null").isEmpty():
        turn += 1
        waiting = pairs.join(state.where("added is null").select(F.col("n").alias("s")), "s", "left_semi")
        seen = waiting.join(state.select(F.col("n").alias("t"), "added"), "t").groupBy(F.col("s").alias("n")).agg(
            F.max(F.coalesce("added", F.lit(False))).alias("hit"), F.max(F.col("added").isNull()).alias("open")
        )
        settled = F.when(F.col("hit"), False).when(~F.col("open"), True)
        state = materialize(state.join(seen, "n", "left").select("n", F.coalesce("added", settled).alias("added")), f"{path}/state{turn}")
    return free.join(state.where("not added").select(F.col("n").alias(ROW)), ROW, "left_anti").select(*cols)


def merge_in_order(source: DataFrame, target: DataFrame, columns: list[str], condition: Condition, path: str) -> tuple[DataFrame, DataFrame]:
    """The tables after jobs replace matched rows and add others, one job after another.

    Every pass merges the next job of each table, so there are as many as one table has jobs.
    Returns the rows, and ``table_name`` and ``_seq`` of the jobs refused for conflicts.
    """
    cols = [T_NAME, *columns]
    source, tables = source.select(*cols, SEQ), target.select(*cols)
    jobs = source.select(T_NAME, SEQ).distinct()
    refused, turn = jobs.limit(0), 0
    left = jobs
    while True:
        now = materialize(left.groupBy(T_NAME).agg(F.min(SEQ).alias(SEQ)), f"{path}/{turn}/jobs")
        if now.isEmpty():
            return tables, refused
        merged = merge_under(source.join(now, [T_NAME, SEQ], "left_semi"), tables, columns, condition, f"{path}/{turn}")
        refused = refused.union(now.join(merged.refused, T_NAME, "left_semi").select(T_NAME, SEQ))
        tables = materialize(merged.rows, f"{path}/{turn}/tables")
        left = materialize(left.join(now, [T_NAME, SEQ], "left_anti"), f"{path}/{turn}/left")
        turn += 1

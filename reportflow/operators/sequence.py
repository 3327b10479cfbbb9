"""Applying many merge units to many tables in one distributed pass.

A *unit* is one application of a job's source rows to its destination table, in a
given order (``seq``): one unit per job when each job loads once, one per delivery
when every delivery is replayed, one per table for a single shared merge.

Upsert semantics, unit after unit: a target row matches a source row when their
keys are equal and non-NULL. If some target row matches two or more source rows
the unit is rejected and changes nothing. Otherwise matched target rows are
replaced whole by their source row and unmatched source rows are inserted.

The order only matters through rejection, and only units whose job repeats a key
can be rejected: such a unit fails when one of its repeated keys is already present,
either in the starting table or inserted by an earlier applied unit. Those units are
resolved by a fixpoint over (table, key) aggregates, each round settling at least
the earliest open unit of every table. Once the applied units are known, the final
rows of each key follow from aggregates alone:

* no applied unit holds the key: the target rows stay;
* the key was absent and exactly one applied unit holds it: that unit's rows;
* otherwise: the last applied unit's (single) row, once per target row, where the
  number of target rows is the starting count or, for a new key, the row count of
  the first applied unit.

Rows with a NULL key never match; every applied unit inserts them again. All steps
are joins and aggregations with map-side combine, so a key held by a large share of
rows (a control genome in every report) never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.runtime import materialize, small_side

UNIT = "_unit"
UNIT_JOB = "_unit_job"
SEQ = "_seq"
T_NAME = "table_name"


def _key_valid(key: list[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass
class MergeOutcome:
    """Result of applying units: the tables afterwards and what each unit did."""

    rows: DataFrame
    units: DataFrame  # table_name, _unit, _unit_job, _seq, applied
    key_stats: DataFrame  # table_name, key..., n_app, g, c_first: per touched key
    added: DataFrame | None = None  # for insert-only merges, the rows that ``rows`` has besides the target's


def _unit_keys(source: DataFrame, units: DataFrame, key: list[str]) -> DataFrame:
    """How many rows ``c`` each unit has of each key.

    Rows meet their units before they are counted, so that one shuffle by job serves both.
    Where units are few, such as one for each table, no rows are gathered by unit.
    """
    held = source.where(_key_valid(key)).select(T_NAME, UNIT_JOB, *key)
    held = held.join(small_side(units.select(T_NAME, UNIT_JOB, UNIT, SEQ)), [T_NAME, UNIT_JOB])
    return held.groupBy(T_NAME, UNIT_JOB, UNIT, SEQ, *key).agg(F.count(F.lit(1)).alias("c"))


def resolve_rejections(
    held: DataFrame,
    target: DataFrame,
    units: DataFrame,
    key: list[str],
    workspace: str,
) -> DataFrame:
    """Decide which units apply. Returns units with a boolean ``applied`` column.

    ``held``: the number of rows ``c`` that each unit has of each key.
    """
    valid = _key_valid(key)
    dup = held.where(F.col("c") >= 2).select(T_NAME, UNIT, UNIT_JOB, SEQ, *key)
    open_units = dup.select(T_NAME, UNIT, UNIT_JOB, SEQ).distinct().cache()
    if open_units.isEmpty():
        return units.withColumn("applied", F.lit(True))

    hot_keys = small_side(dup.select(T_NAME, *key).distinct())
    # Every unit holding a repeated key of some open unit, with its order.
    occ = held.join(hot_keys, [T_NAME, *key], "left_semi").select(T_NAME, *key, UNIT, SEQ)
    occ = occ.cache()
    present0 = (
        target.where(valid)
        .select(T_NAME, *key)
        .join(hot_keys, [T_NAME, *key], "left_semi")
        .distinct()
        .withColumn("present0", F.lit(True))
    )
    present0 = present0.cache()
    unit_keys = dup.select(T_NAME, UNIT, SEQ, *key).cache()

    # state: 'A' applied, 'R' rejected, NULL still open.
    status = open_units.select(UNIT, F.lit(None).cast("string").alias("state"))
    round_no = 0
    open_count = open_units.count()
    while True:
        round_no += 1
        o = _occ_with_state(occ, status)
        per_key = o.groupBy(T_NAME, *key).agg(
            F.min(F.when(F.col("state") == "A", F.col(SEQ))).alias("first_applied"),
            F.min(F.when(F.col("state").isNull(), F.col(SEQ))).alias("first_open"),
        ).join(present0, [T_NAME, *key], "left")
        pending = unit_keys.join(status.where(F.col("state").isNull()), UNIT, "left_semi")
        judged = pending.join(per_key, [T_NAME, *key]).groupBy(UNIT).agg(
            F.max(
                F.coalesce(F.col("present0"), F.lit(False))
                | F.coalesce(F.col("first_applied") < F.col(SEQ), F.lit(False))
            ).alias("threat"),
            F.max(F.coalesce(F.col("first_open") < F.col(SEQ), F.lit(False))).alias("maybe"),
        )
        new_state = F.when(F.col("threat"), F.lit("R")).when(~F.col("maybe"), F.lit("A"))
        status = (
            status.join(judged, UNIT, "left")
            .select(UNIT, F.coalesce(F.col("state"), new_state).alias("state"))
        )
        status = materialize(status, f"{workspace}/status{round_no}")
        remaining = status.where(F.col("state").isNull()).count()
        if remaining == 0:
            break
        if remaining >= open_count:
            raise RuntimeError("merge order could not be resolved")
        open_count = remaining
    return units.join(status, UNIT, "left").select(
        *units.columns, F.coalesce(F.col("state") == "A", F.lit(True)).alias("applied")
    )


def _occ_with_state(occ: DataFrame, status: DataFrame) -> DataFrame:
    """Occurrences tagged with their unit's state; units that cannot fail are applied."""
    flagged = status.withColumn("_open", F.lit(True))
    return occ.join(flagged, UNIT, "left").select(
        *occ.columns,
        F.when(F.col("_open").isNull(), F.lit("A")).otherwise(F.col("state")).alias("state"),
    )


def apply_units(
    source: DataFrame,
    target: DataFrame,
    units: DataFrame,
    key: list[str],
    columns: list[str],
    workspace: str,
    update: bool = True,
) -> MergeOutcome:
    """Apply ``units`` in ``_seq`` order to the tables in ``target``.

    ``source``: table_name, _unit_job and ``columns`` (each job's rows once).
    ``target``: table_name and ``columns``.
    ``units``: table_name, _unit, _unit_job, _seq; ``_unit`` is unique.
    With ``update=False`` nothing is replaced and no unit is rejected: each new key
    is inserted by the first unit holding it, with all of that unit's rows.
    """
    valid = _key_valid(key)
    cols = [T_NAME, *columns]
    # Written, as every round and the final counts read it.
    occ = held = materialize(_unit_keys(source, units, key), f"{workspace}/unit_keys")
    if update:
        decided = resolve_rejections(held, target, units, key, workspace).cache()
        occ = held.join(small_side(decided.where("not applied").select(UNIT)), UNIT, "left_anti")
    else:
        decided = units.withColumn("applied", F.lit(True)).cache()
    applied = decided.where("applied").select(T_NAME, UNIT, UNIT_JOB, SEQ)

    stats = occ.groupBy(T_NAME, *key).agg(
        F.count(F.lit(1)).alias("n_app"),
        F.min(F.struct(SEQ, UNIT_JOB, "c")).alias("f"),
        F.max(F.struct(SEQ, UNIT_JOB)).alias("l"),
    )
    g = target.where(valid).groupBy(T_NAME, *key).agg(F.count(F.lit(1)).alias("g"))
    stats = stats.join(g, [T_NAME, *key], "left").select(
        T_NAME,
        *key,
        "n_app",
        F.coalesce("g", F.lit(0)).alias("g"),
        F.col("f.c").alias("c_first"),
        F.col("f").getField(UNIT_JOB).alias("first_job"),
        F.col("l").getField(UNIT_JOB).alias("last_job"),
    )
    stats = stats.cache()

    if update:
        single = (F.col("g") == 0) & (F.col("n_app") == 1)
        pick = stats.select(
            T_NAME,
            *key,
            F.when(single, F.col("first_job")).otherwise(F.col("last_job")).alias(UNIT_JOB),
            F.when(single, F.lit(1))
            .when(F.col("g") > 0, F.col("g"))
            .otherwise(F.col("c_first"))
            .alias("_copies"),
        )
        touched = stats.select(T_NAME, *key)
    else:
        fresh = stats.where(F.col("g") == 0)
        pick = fresh.select(T_NAME, *key, F.col("first_job").alias(UNIT_JOB), F.lit(1).alias("_copies"))
        touched = fresh.select(T_NAME, *key)

    new_rows = (
        source.where(valid)
        .join(pick, [T_NAME, *key, UNIT_JOB])
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))))
        .select(*cols)
    )
    kept = target.join(touched, [T_NAME, *key], "left_anti").select(*cols)
    null_rows = source.where(~valid).join(applied.select(T_NAME, UNIT_JOB), [T_NAME, UNIT_JOB]).select(*cols)
    rows = kept.unionByName(new_rows).unionByName(null_rows)
    added = None if update else new_rows.unionByName(null_rows)
    return MergeOutcome(rows=rows, units=decided, key_stats=stats, added=added)

"""Single merges of one source batch into many destination tables.

Each destination table receives all of its source rows as one merge. ``merge_on_condition``
handles a caller-given predicate that is not a plain key equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.operators.sequence import SEQ, UNIT, UNIT_JOB, MergeOutcome, apply_units
from reportflow.runtime import materialize, small_side

T_NAME = "table_name"


def last_job_per_key(source: DataFrame, key: str = "Name") -> DataFrame:
    """Per (table, key) keep the rows of the latest-arriving job only.

    ``source`` carries table_name, cts_job_id and ``_seq`` (the job's arrival). Rows
    with a NULL key are all kept; duplicates within the winning job stay. The
    winner is found by aggregation, not by a window, so a hot key is combined
    map-side instead of landing whole in one task.
    """
    valid = source.where(F.col(key).isNotNull())
    latest = valid.groupBy(T_NAME, key).agg(F.max(SEQ).alias("_latest"))
    keep = valid.join(latest, [T_NAME, key]).where(F.col(SEQ) == F.col("_latest")).drop("_latest")
    return keep.unionByName(source.where(F.col(key).isNull()))


def table_units(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Relabel ``source`` so that each table's rows form a single merge unit."""
    src = source.withColumn(UNIT_JOB, F.col(T_NAME))
    units = src.select(T_NAME).distinct().select(
        T_NAME,
        F.col(T_NAME).alias(UNIT),
        F.col(T_NAME).alias(UNIT_JOB),
        F.struct(F.lit(0).alias("o")).alias(SEQ),
    )
    return src, units


def merge_tables(
    source: DataFrame,
    target: DataFrame,
    columns: list[str],
    key: list[str],
    workspace: str,
    update: bool = True,
) -> MergeOutcome:
    """Merge each table's source rows into it in one step.

    Upsert: a table where some target row matches two or more source rows stays
    unchanged; otherwise matched rows are replaced whole and the rest inserted.
    Insert-only (``update=False``): source rows whose key is NULL or absent are added.
    ``source`` is read several times, so store it first if it takes long to compute.
    """
    src, tgt = source.select(T_NAME, *columns), target.select(T_NAME, *columns)
    if update:
        return _upsert(src, tgt, key, workspace)
    src, units = table_units(src)
    return apply_units(src, tgt, units, key, columns, workspace, update=False)


def _upsert(source: DataFrame, target: DataFrame, key: list[str], workspace: str) -> MergeOutcome:
    """One upsert for each table.

    All source rows of an accepted table end up in it, so only keys are compared and no
    source row is moved. A key that the target holds ``g`` times takes its row ``g`` times.
    """
    by = [T_NAME, *key]
    g = target.dropna(subset=key).groupBy(*by).agg(F.count(F.lit(1)).alias("g"))
    c = source.dropna(subset=key).groupBy(*by).agg(F.count(F.lit(1)).alias("c"))
    matched = materialize(g.join(c, by), f"{workspace}/matched")
    refused = small_side(matched.where("c > 1").select(T_NAME).distinct())
    taken = matched.join(refused, T_NAME, "left_anti")
    new = source.join(refused, T_NAME, "left_anti")
    copies = new.join(small_side(taken.where("g > 1").select(*by, "g")), by).withColumn("_copy", F.explode(F.expr("array_repeat(true, int(g) - 1)")))
    kept = target.join(taken.select(*by), by, "left_anti")
    units = table_units(source)[1].join(refused.withColumn("_refused", F.lit(True)), T_NAME, "left")
    units = units.withColumn("applied", F.col("_refused").isNull()).drop("_refused").cache()
    stats = c.join(refused, T_NAME, "left_anti").join(g, by, "left").select(
        *by, F.lit(1).alias("n_app"), F.coalesce("g", F.lit(0)).alias("g"), F.col("c").alias("c_first"),
        F.col(T_NAME).alias("first_job"), F.col(T_NAME).alias("last_job"),
    )
    rows = kept.select(source.columns).unionByName(new).unionByName(copies.select(source.columns))
    return MergeOutcome(rows=rows, units=units, key_stats=stats)


def merge_conflicts(source: DataFrame, target: DataFrame, key: str = "Name") -> DataFrame:
    """Keys where a target row exists and two or more source rows of its table match.

    Output: table_name, key, target_rows, source_rows, jobs (distinct cts_job_id).
    """
    s = (
        source.where(F.col(key).isNotNull())
        .groupBy(T_NAME, key)
        .agg(F.count(F.lit(1)).alias("source_rows"), F.count_distinct("cts_job_id").alias("jobs"))
        .where(F.col("source_rows") >= 2)
    )
    t = target.where(F.col(key).isNotNull()).groupBy(T_NAME, key).agg(F.count(F.lit(1)).alias("target_rows"))
    return s.join(t, [T_NAME, key]).select(T_NAME, key, "target_rows", "source_rows", "jobs")


def merge_on_completeness(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert under: same table, Names equal with NULL matching NULL, and source
    Completeness >= target Completeness (never when either is NULL or NaN).

    For a target row the matching source rows are those of its (table, Name) group
    at or above its completeness, so only the group's two best source values
    matter: the row is replaced when exactly the best reaches it, and the table
    conflicts when the second best does too. A source row matches when the group's
    lowest target completeness is at or below its own. Everything is computed from
    per-group aggregates, never from row pairs.
    """
    comp = F.col("Completeness")
    ok = comp.isNotNull() & ~F.isnan(comp)
    grp = [T_NAME, "Name"]

    s = source.select(T_NAME, *columns)
    t = target.select(T_NAME, *columns)
    s_ok = s.where(ok)
    best = _keyed(
        s_ok.groupBy(*grp).agg(
            F.max("Completeness").alias("_max1"),
            F.max_by(F.struct(*columns), "Completeness").alias("_best"),
        )
    )
    second = _keyed(
        s_ok.join(best, _group_match(s_ok))
        .groupBy(*grp)
        .agg(
            F.sum((F.col("Completeness") == F.col("_max1")).cast("int")).alias("_at_max"),
            F.max(F.when(F.col("Completeness") < F.col("_max1"), F.col("Completeness"))).alias("_below"),
        ),
        "_s",
    )
    groups = best.join(second, (best["_k_t"] == second["_s_t"]) & best["_k_n"].eqNullSafe(second["_s_n"])).select(
        "_k_t",
        "_k_n",
        "_max1",
        "_best",
        F.when(F.col("_at_max") >= 2, F.col("_max1")).otherwise(F.col("_below")).alias("_max2"),
    )
    # The decision for a target row depends only on its group and completeness.
    reach1 = ok & F.coalesce(F.col("_max1") >= F.col("Completeness"), F.lit(False))
    reach2 = ok & F.coalesce(F.col("_max2") >= F.col("Completeness"), F.lit(False))
    judged = t.join(groups, _group_match(t), "left").select(
        *[F.col(c) for c in (T_NAME, *columns)],
        reach2.alias("_conflict"),
        (reach1 & ~reach2).alias("_replace"),
        "_best",
    )
    conflict_tables = judged.where("_conflict").select(T_NAME).distinct()
    kept = judged.where(~F.col("_replace")).select(T_NAME, *columns)
    new_rows = judged.where("_replace").select(T_NAME, *[F.col("_best")[c].alias(c) for c in columns])
    low = _keyed(t.where(ok).groupBy(*grp).agg(F.min("Completeness").alias("_min_t")))
    j = s.join(low, _group_match(s), "left")
    matched = ok & (F.col("Completeness") >= F.col("_min_t"))
    unmatched = j.where(~F.coalesce(matched, F.lit(False))).select(T_NAME, *columns)

    changed = kept.unionByName(new_rows).unionByName(unmatched).join(conflict_tables, T_NAME, "left_anti")
    unchanged = t.join(conflict_tables, T_NAME, "left_semi")
    return changed.unionByName(unchanged)


def _keyed(df: DataFrame, prefix: str = "_k") -> DataFrame:
    """Rename the group columns so that joins back to the rows are unambiguous."""
    return df.withColumnRenamed(T_NAME, f"{prefix}_t").withColumnRenamed("Name", f"{prefix}_n")


def _group_match(rows: DataFrame, prefix: str = "_k"):
    """Same table and Names equal, two NULL Names counting as equal."""
    return (rows[T_NAME] == F.col(f"{prefix}_t")) & rows["Name"].eqNullSafe(F.col(f"{prefix}_n"))

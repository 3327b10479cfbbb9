"""What tables held at any time, and the best genomes that imports left in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.operators.lineage import split_lineage
from reportflow.operators.sequence import SEQ, UNIT_JOB
from reportflow.plans.imports import ImportRun, merge_once_per_job


def table_history(run: ImportRun) -> DataFrame:
    """Every version of every table row, with the time it was valid.

    ``valid_from`` is the arrival of the job that wrote it (NULL for rows that were there
    before), ``valid_to`` that of the job ``replaced_by``. Each applied job replaces all rows of
    its keys, so versions follow from the order of the jobs that hold a key. Only jobs and times
    are ordered by key, not rows. Rows with a NULL key are never replaced.
    """
    out, key = merge_once_per_job(run), ["table_name", *run.spec.key]
    applied = out.units.where("applied").select("table_name", UNIT_JOB, F.struct(f"{SEQ}.received_at", F.col(UNIT_JOB).alias("job")).alias("_by"))
    rows = run.source.join(applied, ["table_name", UNIT_JOB])
    keyed = " and ".join(f"`{k}` is not null" for k in run.spec.key)
    in_order = Window.partitionBy(*key).orderBy(SEQ)
    steps = rows.where(keyed).select(*key, UNIT_JOB, SEQ, "_by").distinct().select(*key, UNIT_JOB, F.lead("_by").over(in_order).alias("_end"))
    counts = out.key_stats.select(*key, "g", "c_first", "first_job")
    # A new key's first rows are the job's own; every later job's row stands in for each of them.
    copies = F.when(F.col("g") > 0, F.col("g")).when(F.col("first_job") == F.col(UNIT_JOB), 1).otherwise(F.col("c_first"))
    loaded = rows.where(keyed).join(steps, [*key, UNIT_JOB]).join(counts, key).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    unnamed = rows.where(f"not ({keyed})").withColumn("_end", F.lit(None).cast(rows.schema["_by"].dataType))
    first = counts.join(applied.withColumnRenamed(UNIT_JOB, "first_job"), ["table_name", "first_job"]).select(*key, F.col("_by").alias("_end"))
    before = run.target().join(first, key, "left").withColumn("_by", F.lit(None).cast(rows.schema["_by"].dataType))
    columns = ["table_name", *run.table.columns, "_by", "_end"]
    versions = loaded.select(*columns).unionByName(unnamed.select(*columns)).unionByName(before.select(*columns))
    return versions.select(
        *columns[:-2], F.col("_by.received_at").alias("valid_from"), F.col("_end.received_at").alias("valid_to"), F.col("_end.job").alias("replaced_by")
    )


def representatives(quality: DataFrame, taxa: DataFrame, rank: str = "genus") -> DataFrame:
    """Each namespace's best genome of every taxon of a rank.

    The most complete genome wins, then the least contaminated, then the smaller name and job.
    Genomes without a taxon or a finite measure don't count; repeated rows change nothing.
    """
    owner = F.substring_index("table_name", ".", 1).alias("namespace")
    measured = " and ".join(f"abs({c}) < double('infinity')" for c in ("Completeness", "Contamination"))
    taxon = split_lineage(taxa).select(owner, "genome", rank).where(F.col(rank).isNotNull()).distinct()
    # NaN counts as greater than infinity, so it is left out too.
    score = F.struct((-F.col("Completeness")).alias("incomplete"), "Contamination", F.col("Name").alias("genome"), F.col("cts_job_id").alias("quality_job"), "Completeness")
    best = quality.where(measured).groupBy(owner, F.col("Name").alias("genome")).agg(F.min(score).alias("best"))
    found = best.join(taxon, ["namespace", "genome"]).groupBy("namespace", rank).agg(F.count("*").alias("genomes"), F.min("best").alias("best"))
    return found.select("namespace", rank, "genomes", *(f"best.{c}" for c in ("genome", "Completeness", "Contamination", "quality_job")))

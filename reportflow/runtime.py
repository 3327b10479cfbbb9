"""Session-level helpers: shared scratch folders, size-checked broadcasts, lineage cuts.

Jobs that iterate or publish tables write intermediate results to a folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), in local mode
also under the warehouse directory, so that a lost executor never loses committed work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a registry-like side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and published tables."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared directory for one run."""
    return f"{shared_dir(spark)}/reportflow-{label}-{uuid.uuid4().hex[:12]}"


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Larger inputs are returned unchanged and joined by shuffle.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""A list of finished deliveries, by which later runs know what is new.

Each run adds one entry: its deliveries and the folders of the tables it wrote. The entry is
what commits a run. Only then are tables pointed at their new folders, and a run that stopped
in between is finished by the next one, so that no delivery is applied twice or lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.sources.tables import TableStore

ENTRY = "number int, delivery_id bigint, table_name string, folder string"


class Ledger:
    """Entries of finished runs below ``path``, a folder that all runs share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _entries(self) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = [str(s.getPath()) for s in fs.listStatus(root)] if fs.exists(root) else []
        done = [d for d in done if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{d}/_SUCCESS"))]
        return self.spark.read.schema(ENTRY).parquet(*done) if done else self.spark.createDataFrame([], ENTRY)

    def new(self, events: DataFrame) -> DataFrame:
        """Those of ``events`` whose delivery no finished run has taken."""
        return events.join(self._entries().select("delivery_id").where("delivery_id is not null"), "delivery_id", "left_anti").select(events.columns)

    def commit(self, events: DataFrame, folders: list[tuple[str, str]]) -> None:
        """Add a run's deliveries and the folders of the tables it wrote."""
        last = self._entries().agg(F.max("number")).first()[0] or 0
        deliveries = events.select("delivery_id").distinct().select(F.lit(last + 1).alias("number"), "delivery_id", F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("folder"))
        tables = self.spark.createDataFrame([(last + 1, None, *f) for f in folders], ENTRY)
        deliveries.unionByName(tables).write.parquet(f"{self.path}/{last + 1:08d}-{uuid.uuid4().hex[:12]}")

    def recover(self, store: TableStore) -> None:
        """Point the tables of the last entry at their folders, in case its run stopped before it did."""
        entries = self._entries().where("table_name is not null")
        last = entries.agg(F.max("number")).first()[0]
        if last:
            store.point([(r["table_name"], r["folder"]) for r in entries.where(F.col("number") == last).collect()])

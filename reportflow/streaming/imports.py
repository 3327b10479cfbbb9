"""Streaming import: every delivery applied in arrival order as events arrive.

Each micro-batch runs the same ordered merge as the batch replay over the batch's
deliveries, starting from the tables that the previous micro-batch committed. It writes
only the tables it changes, to a folder of its own, and then commits a small list that
says which folder holds each table. An attempt that stops midway leaves folders that no
list names; the next attempt uses new ones. A micro-batch that is replayed after its
commit does nothing, so tables and stream progress stay consistent across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.plans.imports import ImportRun
from reportflow.plans.inputs import Inputs
from reportflow.spec import QUALITY_SPEC, ReportSpec, table_schema


class StreamingImport:
    """Applies streamed event deliveries to destination tables kept under ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        lines: DataFrame,
        importers: DataFrame,
        overrides: DataFrame,
        initial: DataFrame,
        state_dir: str,
        spec: ReportSpec = QUALITY_SPEC,
    ):
        self.spark = spark
        self.lines = lines
        self.importers = importers
        self.overrides = overrides
        self.initial = initial
        self.state_dir = state_dir.rstrip("/")
        self.spec = spec

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.state_dir)
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> dict[int, str]:
        """By batch id, the folder of its complete list of tables."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(f"{self.state_dir}/commits")
        if not fs.exists(root):
            return {}
        found = {}
        for st in fs.listStatus(root):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{st.getPath()}/_SUCCESS")):
                found[int(st.getPath().getName().split("-")[0])] = str(st.getPath())
        return found

    def _listed(self, before: int | None) -> DataFrame:
        """``table_name`` and ``_folder`` of the tables written so far."""
        ids = [i for i in self.committed() if before is None or i < before]
        if not ids:
            return self.spark.createDataFrame([], "table_name string, _folder string")
        return self.spark.read.schema("table_name string, _folder string").parquet(self.committed()[max(ids)])

    def tables(self, before: int | None = None) -> DataFrame:
        """The destination rows as of the last committed batch (before ``before`` if given)."""
        listed = self._listed(before)
        rows = self.initial.join(listed, "table_name", "left_anti")
        folders = [r[0] for r in listed.select("_folder").distinct().collect()]
        if not folders:
            return rows
        stored = self.spark.read.schema(self._stored_schema()).parquet(*[f"{self.state_dir}/rows/{f}" for f in folders])
        current = stored.join(listed, ["table_name", "_folder"], "left_semi").drop("_folder")
        return rows.unionByName(current.select(rows.columns))

    def _stored_schema(self) -> T.StructType:
        return T.StructType([*table_schema(self.spec).fields, T.StructField("_folder", T.StringType())])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the deliveries of one micro-batch and commit the tables they change."""
        if batch_id in self.committed():
            return
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        events = batch.persist()
        try:
            inputs = Inputs(self.spark, events, self.lines, self.tables(before=batch_id), self.importers, self.overrides)
            run = ImportRun(inputs, self.spec, workspace=f"{self.state_dir}/work/{attempt}")
            out = run.apply(run.delivery_units(), label="replay")
            run.record_rejections(out, "rejected_deliveries")
            changed = out.units.where("applied").select("table_name").distinct()
            rows = out.rows.join(changed, "table_name", "left_semi").withColumn("_folder", F.lit(attempt))
            rows.write.parquet(f"{self.state_dir}/rows/{attempt}")
            before = self._listed(batch_id).join(changed, "table_name", "left_anti")
            listed = before.unionByName(changed.withColumn("_folder", F.lit(attempt)))
            listed.coalesce(1).write.parquet(f"{self.state_dir}/commits/{attempt}")
        finally:
            events.unpersist()

    def run_available(self, events: DataFrame, checkpoint: str) -> None:
        """Consume every event available now, then stop; restartable from ``checkpoint``.

        Stored copies of a delivery count once, in whichever micro-batches they come.
        """
        q = (
            events.dropDuplicates(["delivery_id"])
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

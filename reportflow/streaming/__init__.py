"""Structured Streaming jobs over job-completion events.

Events are read as a file stream with the declared event schema (never inferred).
Progress lives in each query's checkpoint, so a stopped query restarts where it
left off: routing and validation keep their de-duplication state there, as does the
first-delivery filter with the job ids it has seen, and the
streaming import commits one table snapshot per micro-batch, keyed by batch id,
so a replayed micro-batch is recognised and never applied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.operators.checks import check_event_fields, check_tz_aware
from reportflow.operators.jobs import registry_by_image
from reportflow.spec import EVENT_SCHEMA


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Job events from Parquet files as a stream, oldest files first."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def route_stream(events: DataFrame, importers: DataFrame) -> DataFrame:
    """Each delivery once, with its routing status and importer.

    The registry is a static table joined to the stream; repeated stored copies of
    a delivery are dropped by the stream's de-duplication state.
    """
    reg = F.broadcast(registry_by_image(importers))
    d = events.dropDuplicates(["delivery_id"]).select("delivery_id", "id", "image")
    j = d.join(reg, "image", "left")
    status = (
        F.when(F.col("specs").isNull(), "unrouted").when(F.col("specs") == 1, "routed").otherwise("ambiguous")
    )
    return j.select(
        "delivery_id", "id", status.alias("status"), F.when(F.col("specs") == 1, F.col("_name")).alias("importer")
    )


def validate_stream(events: DataFrame) -> DataFrame:
    """Violations of required fields and zone-aware completion times, per delivery."""
    required = check_event_fields(events).select("delivery_id", "id", "column", "message")
    zones = check_tz_aware(events).select(
        "delivery_id", "id", F.lit("completion_time").alias("column"), "message"
    )
    return required.unionByName(zones)


FIRST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("image", T.StringType()),
    ]
)


def first_delivery_stream(events: DataFrame) -> DataFrame:
    """Each job once, at its first delivery; later deliveries are dropped however late.

    The seen job ids are the stream's de-duplication state (no time limit), kept in the
    checkpoint. Within a micro-batch the earliest delivery by (received_at, delivery_id) wins:
    each task reduces its jobs to these before the state is asked.
    """

    # Defined here so that they are shipped to the Python workers with the query.
    def earliest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("received_at", "ascending"), ("delivery_id", "ascending")])
        places = pa.table({"id": rows["id"], "place": pa.array(range(rows.num_rows), pa.int64())})
        return rows.take(places.group_by("id").aggregate([("place", "min")])["place_min"])

    def first_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [earliest(pa.Table.from_batches([b])) for b in batches]
        if found:
            yield from earliest(pa.concat_tables(found)).to_batches()

    jobs = events.select(*FIRST_SCHEMA.names).repartition("id")
    return jobs.mapInArrow(first_deliveries, FIRST_SCHEMA).dropDuplicates(["id"])


def run_available(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now into a Parquet sink, then stop.

    The file sink and checkpoint together make the output exactly-once across
    restarts.
    """
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

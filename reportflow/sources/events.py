"""Job-completion events: loading, delivery de-duplication and raw JSON intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.spec import EVENT_SCHEMA

ARRIVAL_ORDER = ("received_at", "delivery_id")


def deliveries(events: DataFrame) -> DataFrame:
    """One row per delivery: rows sharing a delivery_id are stored copies."""
    return events.dropDuplicates(["delivery_id"])


def latest_delivery_per_job(events: DataFrame) -> DataFrame:
    """Collapse redeliveries to one row per job: its last delivery and delivery counts.

    The last delivery is the greatest (received_at, delivery_id). One aggregation
    with map-side combine; stored copies of a delivery do not change the result.
    """
    last = F.max(
        F.struct(
            "received_at",
            "delivery_id",
            "namespace_prefix",
            "image",
            "image_digest",
            "completion_time",
            "input_file_count",
            "output_file_count",
        )
    )
    return events.groupBy("id").agg(
        last.alias("last"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("received_at").alias("first_received"),
    ).select(
        "id",
        F.col("last.delivery_id").alias("delivery_id"),
        F.col("last.received_at").alias("received_at"),
        F.col("last.namespace_prefix").alias("namespace_prefix"),
        F.col("last.image").alias("image"),
        F.col("last.image_digest").alias("image_digest"),
        F.col("last.completion_time").alias("completion_time"),
        "deliveries",
        "first_received",
        F.col("last.input_file_count").alias("input_file_count"),
        F.col("last.output_file_count").alias("output_file_count"),
    )


def event_json_schema() -> T.StructType:
    """The event schema plus the column that receives malformed records."""
    return T.StructType(EVENT_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])


def read_event_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines event files with the declared schema, never inferring types.

    Returns (events, quarantine). Malformed lines go to quarantine with their text;
    the events frame has exactly the event schema.
    """
    raw = (
        spark.read.schema(event_json_schema())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .json(path)
    )
    # Spark refuses queries over raw JSON that reference only the corrupt column,
    # so the split runs over a cached copy.
    raw = raw.withColumn("source_file", F.input_file_name()).cache()
    good = raw.where(F.col("_corrupt_record").isNull()).select(*EVENT_SCHEMA.fieldNames())
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select(
        F.col("_corrupt_record").alias("text"), "source_file"
    )
    return good, bad


# Reference SQL (DuckDB) for latest_delivery_per_job over the job_events view.
LATEST_DELIVERY_PER_JOB_SQL = """
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM job_events ORDER BY delivery_id),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS deliveries,
         min(received_at) OVER (PARTITION BY id) AS first_received
  FROM d
)
SELECT id, delivery_id, received_at, namespace_prefix, image, image_digest, completion_time,
       deliveries, first_received
FROM r WHERE rn = 1
"""

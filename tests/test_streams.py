"""Job events that arrive in a stream, with stops in between."""

from datetime import datetime

from pyspark.sql import functions as F

from reportflow.spec import EVENT_SCHEMA
from reportflow.streaming import first_delivery_stream, read_event_stream, run_available


def add_events(spark, rows, folder):
    """Made-up deliveries (id, delivery_id, hour or None) as one more file."""
    told = spark.createDataFrame([(i, d, h and datetime(2024, 1, 1, h)) for i, d, h in rows], "id string, delivery_id long, received_at timestamp")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields if f.name not in told.columns]
    told.select("*", *others).select(*EVENT_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


def test_first_deliveries_over_restarts(spark, tmp_path):
    events, sink, checkpoint = (f"{tmp_path}/{x}" for x in ("events", "out", "checkpoint"))
    add_events(spark, [("a", 5, 3), ("a", 4, 3), ("a", 1, 9), ("b", 2, None), ("b", 3, 8), (None, 7, 2), (None, 6, 4)], events)
    stream = first_delivery_stream(read_event_stream(spark, events))
    # No Python call for each job, which takes milliseconds apiece.
    assert "FlatMapGroups" not in stream._jdf.queryExecution().analyzed().toString()
    run_available(stream, sink, checkpoint)
    # Earlier times that arrive later change nothing.
    add_events(spark, [("a", 0, 1), ("c", 9, 6), ("c", 8, 7), (None, 10, 1)], events)
    run_available(first_delivery_stream(read_event_stream(spark, events)), sink, checkpoint)
    found = {(r.id, r.delivery_id) for r in spark.read.parquet(sink).collect()}
    assert found == {("a", 4), ("b", 3), (None, 7), ("c", 9)} and spark.read.parquet(sink).count() == 4

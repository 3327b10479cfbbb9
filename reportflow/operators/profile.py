"""Monitoring views over events, manifests and report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.functions.text import zoned_timestamp
from reportflow.operators.jobs import VALID_TABLE
from reportflow.sources.events import deliveries, latest_delivery_per_job
from reportflow.sources.reports import file_headers

# Characters a Hadoop path glob treats specially.
GLOB_CHARS = r"[*?\[\]{}]"


def delivery_lag(events: DataFrame) -> DataFrame:
    """Per job: completion instant (UTC), first and last arrival, deliveries and lag."""
    j = latest_delivery_per_job(events)
    agg = events.groupBy("id").agg(F.max("received_at").alias("last_received"))
    completed = zoned_timestamp(F.col("completion_time"))
    lag = (F.unix_micros("first_received") - F.unix_micros("completed_at")) / F.lit(1e6)
    return (
        j.join(agg, "id")
        .select("id", completed.alias("completed_at"), "first_received", "last_received", "deliveries")
        .withColumn("lag_seconds", lag.cast("double"))
    )


def manifest_path_issues(events: DataFrame, selected: DataFrame, lines: DataFrame) -> DataFrame:
    """Manifest entries a file reader could mishandle, one row per (id, file, issue)."""
    entries = deliveries(events).select("delivery_id", "id", F.explode("outputs").alias("o")).select(
        "delivery_id", "id", F.col("o.file").alias("file"), F.col("o.crc64nvme").alias("crc")
    )
    per_row = entries.groupBy("delivery_id", "id", "file").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("crc").isNull() | (F.col("crc") == "")).cast("int")).alias("no_crc"),
    )
    leaf = F.regexp_extract("file", r"([^/]*)\z", 1)
    issues = F.array(
        F.when(F.col("n") > 1, F.lit("listed_twice")),
        F.when(leaf.startswith("_") | leaf.startswith("."), F.lit("hidden_name")),
        F.when(F.col("file").rlike(GLOB_CHARS), F.lit("glob_chars")),
        F.when(F.col("file").contains(" "), F.lit("space")),
        F.when(F.col("no_crc") == 1, F.lit("no_checksum")),
    )
    path_issues = per_row.select("id", "file", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    with_lines = lines.select("file").distinct()
    empty = (
        selected.where(F.col("file").isNotNull())
        .select("id", "file")
        .join(with_lines, "file", "left_anti")
        .select("id", "file", F.lit("empty_report").alias("issue"))
    )
    return path_issues.unionByName(empty).distinct()


def header_mismatch_files(selected: DataFrame, lines: DataFrame, columns: list[str], separator: str = "\t") -> DataFrame:
    """Selected files whose header deviates from the standard column order.

    kind: 'missing' (a standard column absent), 'reordered' (standard columns in
    another relative order) or 'extra' (only added columns).
    """
    files = selected.where(F.col("file").isNotNull()).select("file").distinct()
    heads = files.join(file_headers(lines, separator), "file")
    std = F.array(*[F.lit(c) for c in columns])
    cells = F.col("header_cells")
    has_all = F.size(F.array_except(std, cells)) == 0
    in_std = F.filter(cells, lambda c: F.array_contains(std, c))
    kind = (
        F.when(~has_all, "missing")
        .when(in_std != std, "reordered")
        .otherwise("extra")
    )
    return heads.where(F.col("header") != F.lit(separator.join(columns))).select(
        "file", "header", kind.alias("kind")
    )


def null_name_rows(stamped: DataFrame, events: DataFrame) -> DataFrame:
    counts = latest_delivery_per_job(events).select(F.col("id").alias("cts_job_id"), "deliveries")
    return stamped.where(F.col("Name").isNull()).select("file", "line_no", "cts_job_id").join(
        counts, "cts_job_id", "left"
    ).select("file", "line_no", "cts_job_id", "deliveries")


def duplicate_names_in_jobs(stamped: DataFrame) -> DataFrame:
    return (
        stamped.where(F.col("Name").isNotNull())
        .groupBy("cts_job_id", "Name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))
        .where(F.col("rows") >= 2)
    )


def skipped_inputs(selected: DataFrame, stamped: DataFrame, events: DataFrame) -> DataFrame:
    jobs = selected.where(F.col("file").isNotNull()).select("id").distinct()
    last = latest_delivery_per_job(events).select("id", "input_file_count")
    reported = stamped.groupBy(F.col("cts_job_id").alias("id")).agg(F.count_distinct("Name").alias("reported"))
    j = jobs.join(last, "id").join(reported, "id", "left")
    rep = F.coalesce("reported", F.lit(0)).cast("bigint")
    return j.select("id", "input_file_count", rep.alias("reported"), (F.col("input_file_count") - rep).alias("skipped"))


def frequent_names(stamped: DataFrame, share: float = 0.01) -> DataFrame:
    """Names on more than ``share`` of all rows, with exact counts.

    The total is one scalar; counts are a map-side combined aggregation, so the
    dominant name itself is what the partial aggregates absorb.
    """
    total = stamped.count()
    return (
        stamped.where(F.col("Name").isNotNull())
        .groupBy("Name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > F.lit(share * total))
    )


def rows_per_file_quantiles(selected: DataFrame, lines: DataFrame, rows: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of data rows per report file; the maximum is exact."""
    files = selected.where(F.col("file").isNotNull()).select("file").distinct()
    with_lines = files.join(file_headers(lines, "\t").select("file"), "file")
    counts = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    per_file = with_lines.join(counts, "file", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    agg = per_file.agg(
        F.percentile_approx("n", list(ps), 100000).alias("q"),
        F.max("n").alias("mx"),
        F.count(F.lit(1)).alias("files"),
    )
    items = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias("rows")) for i, p in enumerate(ps)]
    items.append(F.struct(F.lit(1.0).alias("p"), F.col("mx").alias("rows")))
    return agg.select(F.explode(F.array(*items)).alias("x"), "files").select(
        F.col("x.p").alias("p"), F.col("x.rows").cast("bigint").alias("rows"), F.col("files").cast("bigint")
    )


def registry_validation(importers: DataFrame, overrides: DataFrame, events: DataFrame) -> DataFrame:
    """Registry specs and overrides that would misroute jobs or fail every import."""
    per_image = importers.groupBy("image").agg(F.count(F.lit(1)).alias("_n"))
    imp = importers.join(per_image, "image")
    dt = F.element_at("importer_meta", F.lit("deltatable"))
    issues = F.array(
        F.when(F.col("_n") > 1, F.lit("duplicate_image")),
        F.when(dt.isNull() | (dt == ""), F.lit("no_deltatable")),
        F.when(dt.isNotNull() & (dt != "") & ~dt.rlike(VALID_TABLE), F.lit("bad_deltatable")),
    )
    a = imp.select(
        F.lit("importers").alias("source"),
        F.col("name").alias("item"),
        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
    )
    ov = overrides.select("image", "image_digest").distinct()
    known = importers.select("image").distinct().withColumn("_known", F.lit(True))
    used = events.select("image", "image_digest").distinct().withColumn("_used", F.lit(True))
    o = ov.join(known, "image", "left").join(used, ["image", "image_digest"], "left")
    o_issues = F.array(
        F.when(F.col("_known").isNull(), F.lit("no_importer")),
        F.when(F.col("_used").isNull(), F.lit("unused")),
    )
    b = o.select(
        F.lit("digest_overrides").alias("source"),
        F.col("image_digest").alias("item"),
        F.explode(F.filter(o_issues, lambda x: x.isNotNull())).alias("issue"),
    )
    return a.unionByName(b).distinct()

"""Routing jobs to importers and resolving their destination tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reportflow.runtime import small_side
from reportflow.sources.events import latest_delivery_per_job
from reportflow.spec import ReportSpec

# A destination is two non-empty parts of ASCII letters, digits and '_' joined by one '.'.
VALID_TABLE = r"^[A-Za-z0-9_]+\.[A-Za-z0-9_]+\z"


def registry_by_image(importers: DataFrame) -> DataFrame:
    """One row per image: how many specs serve it and, when exactly one, which."""
    return importers.groupBy("image").agg(
        F.count(F.lit(1)).alias("specs"),
        F.min("name").alias("_name"),
        F.min("py_module").alias("_py_module"),
        F.min_by("importer_meta", "name").alias("_meta"),
    )


def route_jobs(events: DataFrame, importers: DataFrame) -> DataFrame:
    """Pair every job with the importer registered for its image.

    status is 'routed' for exactly one matching spec, 'unrouted' for none and
    'ambiguous' for several. The registry is broadcast after a size check.
    """
    jobs = latest_delivery_per_job(events)
    reg = small_side(registry_by_image(importers))
    j = jobs.join(reg, "image", "left")
    status = (
        F.when(F.col("specs").isNull(), "unrouted")
        .when(F.col("specs") == 1, "routed")
        .otherwise("ambiguous")
    )
    routed = F.col("specs") == 1
    return j.select(
        "id",
        "image",
        status.alias("status"),
        F.when(routed, F.col("_name")).alias("importer"),
        F.when(routed, F.col("_py_module")).alias("py_module"),
        F.when(routed, F.col("_meta")).alias("importer_meta"),
        "image_digest",
        "namespace_prefix",
        "received_at",
        "delivery_id",
        "deliveries",
        "first_received",
        "completion_time",
        "input_file_count",
    )


def distinct_overrides(overrides: DataFrame) -> DataFrame:
    """One override per (image, image_digest); stored copies collapse."""
    return overrides.groupBy("image", "image_digest").agg(
        F.min("reason").alias("override_reason"),
        F.min_by("importer_meta", "reason").alias("override_meta"),
    )


def _merge_meta(base, override):
    """``base`` with every key of ``override`` replaced or added."""
    ov = F.coalesce(override, F.create_map().cast("map<string,string>"))
    kept = F.map_filter(
        F.coalesce(base, F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(F.map_keys(ov), k),
    )
    return F.when(base.isNull() & override.isNull(), F.lit(None)).otherwise(F.map_concat(kept, ov))


def job_routes(events: DataFrame, importers: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every job with its routing, effective metadata and destination table.

    Columns: id, image, image_digest, status, importer, py_module, override_reason,
    meta, deltatable, namespace_prefix, table_name, namespace, valid, plus the last
    delivery's arrival (received_at, delivery_id), delivery counts and completion time.
    """
    routed = route_jobs(events, importers)
    ov = small_side(distinct_overrides(overrides))
    j = routed.join(ov, ["image", "image_digest"], "left")
    is_routed = F.col("status") == "routed"
    meta = F.when(is_routed, _merge_meta(F.col("importer_meta"), F.col("override_meta")))
    deltatable = F.when(is_routed, F.element_at(meta, F.lit("deltatable")))
    prefix = F.col("namespace_prefix")
    table_name = F.when(
        (prefix != "") & (deltatable != ""), F.concat(prefix, deltatable)
    )
    return (
        j.select(
            "id",
            "image",
            "image_digest",
            "status",
            "importer",
            "py_module",
            F.when(is_routed, F.col("override_reason")).alias("override_reason"),
            meta.alias("meta"),
            deltatable.alias("deltatable"),
            "namespace_prefix",
            table_name.alias("table_name"),
            "received_at",
            "delivery_id",
            "deliveries",
            "first_received",
            "completion_time",
            "input_file_count",
        )
        .withColumn(
            "namespace",
            F.when(
                F.instr("table_name", ".") > 0, F.substring_index("table_name", ".", 1)
            ),
        )
        .withColumn("valid", F.coalesce(F.col("table_name").rlike(VALID_TABLE), F.lit(False)))
    )


def resolve_target_table(routes: DataFrame) -> DataFrame:
    return routes.select("id", "image", "table_name", "namespace", "valid")


def route_by_digest(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("status") == "routed").select(
        "id", "importer", "image_digest", "override_reason", "meta", "deltatable"
    )


def select_job_outputs(events: DataFrame, spec: ReportSpec) -> DataFrame:
    """Each job of the spec's image with its report files, over all its deliveries.

    A report file is a manifest path ending in the spec's suffix (case-sensitive).
    A job with no such path gives one row with file and uri NULL.
    """
    jobs = events.where(F.col("image") == spec.image)
    picked = jobs.select(
        "id",
        F.explode_outer(
            F.filter("outputs", lambda o: o["file"].endswith(spec.suffix))["file"]
        ).alias("file"),
    ).distinct()
    has_file = F.max(F.col("file").isNotNull().cast("int")).over(Window.partitionBy("id"))
    out = picked.withColumn("_has", has_file).where(
        F.col("file").isNotNull() | (F.col("_has") == 0)
    )
    return out.select(
        "id",
        "file",
        F.when(F.col("file").isNotNull(), F.concat(F.lit("s3a://"), "file")).alias("uri"),
    )


def job_report_files(events: DataFrame, spec: ReportSpec) -> DataFrame:
    """(id, file) pairs of the spec's jobs, one job per file (the smallest id if shared)."""
    sel = select_job_outputs(events, spec).where(F.col("file").isNotNull())
    return sel.groupBy("file").agg(F.min("id").alias("cts_job_id"))


# Reference SQL (DuckDB) for route_jobs over the job_events and importers views.
ROUTE_JOBS_SQL = """
WITH d AS (SELECT DISTINCT ON (delivery_id) * FROM job_events ORDER BY delivery_id),
last AS (
  SELECT id, image,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC) AS rn
  FROM d
),
reg AS (SELECT image, count(*) AS n, min(name) AS name, min(py_module) AS py_module FROM importers GROUP BY image)
SELECT id, last.image,
       CASE WHEN n IS NULL THEN 'unrouted' WHEN n = 1 THEN 'routed' ELSE 'ambiguous' END AS status,
       CASE WHEN n = 1 THEN name END AS importer,
       CASE WHEN n = 1 THEN py_module END AS py_module
FROM last LEFT JOIN reg ON last.image = reg.image
WHERE rn = 1
"""

# Reference SQL (DuckDB) for select_job_outputs over the job_events view.
SELECT_JOB_OUTPUTS_SQL = """
WITH q AS (SELECT DISTINCT id FROM job_events WHERE image = 'cr.example.net/tasks/qualcheck'),
e AS (SELECT id, unnest(outputs) AS o FROM job_events WHERE image = 'cr.example.net/tasks/qualcheck'),
f AS (SELECT DISTINCT id, o.file AS file FROM e WHERE suffix(o.file, 'quality_report.tsv'))
SELECT id, file, 's3a://' || file AS uri FROM f
UNION ALL
SELECT id, NULL AS file, NULL AS uri FROM q WHERE id NOT IN (SELECT id FROM f)
"""

"""Reading report files where manifests say they lie, as lines with their numbers.

Manifest paths are literal: each names one file, whatever characters it holds. Spark would
take brackets and stars for patterns and pass over names that begin with ``_`` or ``.``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.runtime import materialize, small_side

LINES = "file string, line_no int, text string"
_COPY_THREADS = 16
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that a path pattern treats specially."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Whether Spark's readers pass over a file because of its name."""
    name = path.rsplit("/", 1)[-1]
    return name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_")


def _plain(path: Column) -> Column:
    """A path without scheme and host, which readers spell in several ways."""
    return F.regexp_replace(path, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _read_path() -> Column:
    """The path of the file that a row was read from, as it was before it was put into a URL."""
    return _plain(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))))


def _copy_hidden(spark: SparkSession, paths: list[str], folder: str) -> list[str]:
    """Copies of files whose names hide them, under names that don't; streamed, not held."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def copy(numbered: tuple[int, str]) -> str:
        source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (numbered[1], f"{folder}/{numbered[0]}.txt"))
        jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf)
        return target.toString()

    with ThreadPoolExecutor(_COPY_THREADS) as pool:
        return list(pool.map(copy, enumerate(paths)))


@contextmanager
def _few_listing_tasks(spark: SparkSession, paths: int) -> Iterator[None]:
    """Has Spark look up ``paths`` files in tasks of some hundred each, not in one task for nearly every file."""
    old = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(old), max(spark.sparkContext.defaultParallelism, paths // 500)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, old)


def read_report_lines(spark: SparkSession, root: str, files: DataFrame, workspace: str) -> DataFrame:
    """The lines of ``files`` (a ``file`` column) below ``root``: ``file``, ``line_no``, ``text``.

    ``root`` goes before each path as it is, like ``s3a://`` or ``file:/store/``. A file listed
    several times is read once, an empty one has no lines, and a missing one is an error. Only
    paths reach the driver. Large files are read in parts; the lines are stored below
    ``workspace``, so later steps don't open the files again.
    """
    names = sorted({r["file"] for r in files.select("file").where("file is not null").distinct().toLocalIterator()})
    if not names:
        return spark.createDataFrame([], LINES)
    hidden = [n for n in names if is_hidden(n)]
    copies = _copy_hidden(spark, [root + n for n in hidden], f"{workspace}/hidden")
    opened = [(n, root + n) for n in names if not is_hidden(n)] + list(zip(hidden, copies))
    known = spark.createDataFrame(opened, "file string, path string").select("file", F.regexp_replace(_plain(F.col("path")), "//+", "/").alias("path"))
    with _few_listing_tasks(spark, len(opened)):
        text = spark.read.text([literal_path(p) for _, p in opened])
    text = text.select(
        _read_path().alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("text")
    )
    stored = materialize(text, f"{workspace}/lines")
    # A part's lines are numbered in order; parts count on from those before them.
    parts = stored.groupBy("path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    parts = small_side(parts.withColumn("before", before).join(known, "path").select("file", "path", "block", "first", "before"))
    number = F.col("row") - F.col("first") + F.col("before") + 1
    return stored.join(parts, ["path", "block"]).select("file", number.cast("int").alias("line_no"), "text")

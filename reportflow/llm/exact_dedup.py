"""Exact duplicates of texts that arrive in batches, each kept as an immutable snapshot.

White space doesn't count. A snapshot stores every text that no earlier one has, and a binary
fuse filter over their keys. A new batch first settles its own duplicates. Then the filters,
at some 9 bits a text, say which of its texts may be stored already; only these are compared,
byte by byte, with the stored texts of the same key. So old texts that nothing repeats are
neither read nor moved.

A filter covers one bucket of keys, so that it is built and asked in one task of bounded size.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.runtime import materialize, small_side

WHITE_SPACE = b" \t\n\v\f\r"
# Keys in one filter, about.
BUCKET_KEYS = 500_000


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class FuseFilter:
    """A fixed set of 64-bit keys in 9 bits each: it knows all its keys and 1 in 256 others.

    Each key has a place in three neighbouring segments of a table of bytes. The bytes there,
    combined by exclusive or, give the key's fingerprint.
    """

    def __init__(self, seed: int, width: int, segments: int, table: np.ndarray):
        self.seed, self.width, self.segments, self.table = seed, width, segments, table

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three places in the table for each key, and its fingerprint."""
        h = _mixed(keys, self.seed)
        first = ((h >> np.uint64(32)) * np.uint64(self.segments * self.width) >> np.uint64(32)).astype(np.int64)
        segment, inside = first // self.width * self.width, np.uint64(self.width - 1)
        second = segment + self.width + (h & inside).astype(np.int64)
        third = segment + 2 * self.width + (h >> np.uint64(16) & inside).astype(np.int64)
        return np.stack([first, second, third]), (h * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Place the keys one after another that are alone somewhere, and fill the table in reverse."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        width = 1 << min(16, int(math.log(n) / math.log(3.33) + 2.25))
        slots = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        segments = max(1, math.ceil(slots / width) - 2)
        for seed in range(1000):
            found = cls(seed, width, segments, np.zeros((segments + 2) * width, np.uint8))
            if found._fill(keys):
                return found
        raise RuntimeError("no seed places all keys")

    def _fill(self, keys: np.ndarray) -> bool:
        places, marks = self._places(keys)
        number = np.arange(len(keys))
        count = np.bincount(places.ravel(), minlength=len(self.table))
        # The sum of the keys at a place is the key itself once it is alone.
        held = np.bincount(places.ravel(), np.tile(number, 3), len(self.table)).astype(np.int64)
        order, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            key, at = np.unique(held[alone], return_index=True)
            order.append((key, alone[at]))
            left = places[:, key].ravel()
            np.subtract.at(count, left, 1)
            np.subtract.at(held, left, np.tile(key, 3))
            alone = np.unique(left[count[left] == 1])
        if sum(len(key) for key, _ in order) < len(keys):
            return False
        for key, place in reversed(order):
            self.table[place] = marks[key] ^ np.bitwise_xor.reduce(self.table[places[:, key]])
        return True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, marks = self._places(keys.astype(np.uint64))
        return np.bitwise_xor.reduce(self.table[places]) == marks

    def to_bytes(self) -> bytes:
        return struct.pack("<QII", self.seed, self.width, self.segments) + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        return cls(*struct.unpack_from("<QII", data), np.frombuffer(data, np.uint8, offset=16))


def _digested(docs: DataFrame, fields: str) -> DataFrame:
    """Some of ``doc_id``, ``chars``, ``digest``, ``key`` and ``body`` for every row.

    ``body`` is the text without white space, ``chars`` the length of the text as given.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = {"doc_id": kind, "chars": "bigint", "digest": "binary", "key": "bigint", "body": "binary"}
    names = fields.split()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            bodies = [t.encode("utf-8", "replace").translate(None, WHITE_SPACE) for t in texts]
            digests = [hashlib.sha256(b).digest() for b in bodies]
            columns = {
                "doc_id": batch.column("doc_id"), "chars": pa.array(map(len, texts), pa.int64()), "digest": pa.array(digests, pa.binary()),
                "key": pa.array(np.frombuffer(b"".join(d[:8] for d in digests), "<i8")), "body": pa.array(bodies, pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} {kinds[n]}" for n in names))


def _filters(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``filter`` over the keys of the stored texts."""

    def build(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        return pa.table({"bucket": group.column("bucket")[:1], "filter": pa.array([FuseFilter.build(keys.view(np.uint64)).to_bytes()], pa.binary())})

    return texts.select("key", _bucket(buckets)).groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def _bucket(buckets: int):
    return F.pmod("key", F.lit(buckets)).cast("int").alias("bucket")


def _screened(keys: DataFrame, snapshot: str) -> DataFrame:
    """Those of the distinct ``keys`` that a snapshot's filters may hold."""
    filters = keys.sparkSession.read.parquet(f"{snapshot}/filters")
    buckets = filters.agg(F.max("buckets")).first()[0]
    if not buckets:
        return keys.limit(0)

    def ask(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return asked.select(["key"]).slice(0, 0)
        known = FuseFilter.from_bytes(held.column("filter")[0].as_py())
        return asked.select(["key"]).filter(pa.array(known.may_hold(asked.column("key").to_numpy().view(np.uint64))))

    return keys.select("key", _bucket(buckets)).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(ask, "key bigint")


def add_snapshot(docs: DataFrame, path: str, earlier: Sequence[str] = ()) -> None:
    """Store a batch of documents in the new folder ``path``, after the ``earlier`` snapshots.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL counts as empty.
    Stored are ``members`` (a row for each document), ``texts`` (a row for each different text
    with the snapshot that has its bytes) and ``filters``. An empty batch gives empty tables.
    """
    spark = docs.sparkSession
    numbered = _digested(docs, "doc_id chars digest key").withColumn("row", F.monotonically_increasing_id())
    members = materialize(numbered, f"{path}/members")
    bodies = _digested(docs, "key body").distinct()
    home = F.lit(path)
    if earlier:
        keys = members.select("key").distinct()
        known = small_side(materialize(reduce(DataFrame.union, (_screened(keys, s) for s in earlier)).distinct(), f"{path}/screened"))
        stored = reduce(DataFrame.union, (spark.read.parquet(f"{s}/texts").where("body is not null") for s in earlier))
        exact = stored.join(known, "key", "left_semi").select("key", "body", F.col("home").alias("found"))
        bodies, home = bodies.join(exact, ["key", "body"], "left"), F.coalesce("found", F.lit(path))
    own = home == path
    texts = bodies.select("key", F.unhex(F.sha2("body", 256)).alias("digest"), home.alias("home"), F.when(own, F.col("body")).alias("body"))
    texts.write.option("compression", "zstd").parquet(f"{path}/texts")
    new = spark.read.parquet(f"{path}/texts").where("body is not null")
    buckets = -(-new.count() // BUCKET_KEYS)
    _filters(new, max(buckets, 1)).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/filters")


def duplicate_groups(spark: SparkSession, snapshots: Sequence[str]) -> DataFrame:
    """One row per document of the snapshots, in which every text has one document that stays.

    It is the one with the longest text as given, then that with the smallest ``doc_id`` (NULL
    last); of repeated rows, one stays. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the text without white space.
    """
    members, texts = (
        reduce(DataFrame.union, (spark.read.parquet(f"{s}/{t}").withColumn("batch", F.lit(i)) for i, s in enumerate(snapshots)))
        for t in ("members", "texts")
    )
    homes = texts.select("batch", "digest", "home")
    # The least of these stays.
    rank = F.struct((-F.col("chars")).alias("short"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "batch", "row")
    parts = members.groupBy("batch", "digest").agg(F.count("*").alias("n"), F.min(rank).alias("best")).join(homes, ["batch", "digest"])
    groups = parts.groupBy("digest", "home").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    found = homes.join(groups, ["digest", "home"]).select("batch", "digest", "group_size", "best")
    kept = (F.col("best.batch") == F.col("batch")) & (F.col("best.row") == F.col("row"))
    return members.join(found, ["batch", "digest"]).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "digest")

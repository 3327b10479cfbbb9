"""Token ids on disk as directly addressable codes.

A segment stores its ids in levels of 8-bit chunks. Level 0 holds the low byte of every
id; a bitmap marks the ids that go on, whose next bytes form level 1, and so on. A rank
directory (ones before each 64-byte block of a bitmap) says where an id continues, so any
token is found by one step per level, without decoding what lies before it.

Segments are rows of a Parquet table, which every store that Spark writes can hold. They
carry the ids of whole documents in ascending order of ``doc_id``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.packing import END_ID, partition_starts
from reportflow.llm.tokens import encoded_batches, read_tokenizer

# Tokens after which a segment closes; a longer document makes a longer segment.
SEGMENT_TOKENS = 1_000_000
BLOCK_BYTES = 64
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_segment(ids: np.ndarray) -> bytes:
    """Levels, bitmaps and rank directories of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        chunks, rest = (rest & 0xFF).astype(np.uint8), rest >> 8
        more = rest > 0
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(_ones(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES)) if len(bitmap) else np.zeros(0)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(ones) else np.zeros(0, "<u4")
        levels.append((len(chunks), ranks.tobytes() + bitmap.tobytes() + chunks.tobytes()))
        rest = rest[more]
        if not len(rest):
            break
    return struct.pack("<I", len(levels)) + b"".join(struct.pack("<Q", n) for n, _ in levels) + b"".join(x for _, x in levels)


def _ones(bitmap: np.ndarray) -> np.ndarray:
    return _ONES[bitmap].astype(np.uint32)


class Segment:
    """Read access to one encoded segment."""

    def __init__(self, data: bytes):
        (count,) = struct.unpack_from("<I", data)
        self.sizes = struct.unpack_from(f"<{count}Q", data, 4)
        self.levels, at = [], 4 + 8 * count
        for n in self.sizes:
            width = -(-n // 8)
            blocks = -(-width // BLOCK_BYTES)
            ranks = np.frombuffer(data, "<u4", blocks, at)
            bitmap = np.frombuffer(data, np.uint8, width, at + 4 * blocks)
            self.levels.append((ranks, bitmap, np.frombuffer(data, np.uint8, n, at + 4 * blocks + width)))
            at += 4 * blocks + width + n

    def __len__(self) -> int:
        return self.sizes[0]

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, read from one chunk per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (ranks, bitmap, chunks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // BLOCK_BYTES
            i = int(ranks[block]) + int(_ones(bitmap[block * BLOCK_BYTES : byte]).sum()) + int(_ONES[bitmap[byte] & ((1 << bit) - 1)])
        return value

    def ids(self) -> np.ndarray:
        """All ids, as little-endian uint32."""
        above = np.zeros(0, "<u4")
        for _, bitmap, chunks in reversed(self.levels):
            whole = chunks.astype("<u4")
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
            whole[more] |= above << np.uint32(8)
            above = whole
        return above


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` and write the segments to the new folder ``path``.

    Rows are ordered by ``doc_id`` (NULL first), equal ids by text. A NULL or empty text is
    stored as the end id alone; columns besides ``doc_id`` and ``text`` are ignored. Columns
    written: ``part`` and ``start_in_part`` (place of the segment), ``tokens``, ``doc_ids``,
    ``doc_tokens`` and ``codes``.
    """
    definition = read_tokenizer(tokenizer)
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, 0
        docs_, sizes, parts = [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            columns = [[part], [start], [len(ids)], [docs_], [sizes], [encode_segment(ids)]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], [f.name for f in fields])

        fields = None
        for rows, ids in encoded_batches(batches, definition, end_id):
            fields = fields or [
                pa.field("part", pa.int32()), pa.field("start_in_part", pa.int64()), pa.field("tokens", pa.int64()),
                pa.field("doc_ids", pa.list_(rows.schema.field("doc_id").type)), pa.field("doc_tokens", pa.list_(pa.int64())),
                pa.field("codes", pa.binary()),
            ]
            for doc, x in zip(rows.column("doc_id").to_pylist(), ids):
                docs_.append(doc)
                sizes.append(len(x) // 4)
                parts.append(x)
                held += sizes[-1]
                if held >= SEGMENT_TOKENS:
                    yield close()
                    start, held = start + held, 0
                    docs_, sizes, parts = [], [], []
        if sizes:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"part int, start_in_part bigint, tokens bigint, doc_ids array<{key}>, doc_tokens array<bigint>, codes binary"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before this one; the checksum is that of the
    document's ids as little-endian uint32, taken from the decoded segments.
    """
    segments = spark.read.parquet(path)
    key = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, docs_, sizes, codes in zip(*(batch.column(i) for i in range(5))):
                ids, sizes = Segment(codes.as_py()).ids(), np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                data, starts = memoryview(ids.tobytes()), ends - sizes
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [docs_.values, pa.array([part.as_py()] * n, pa.int32()), pa.array(starts + start.as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    decoded = segments.select("part", "start_in_part", "doc_ids", "doc_tokens", "codes").mapInArrow(
        decode, f"doc_id {key}, part int, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
    starts = partition_starts(segments.select("part", "tokens"), "part", "tokens")
    return decoded.join(starts, "part").select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The ids at global places: ``place`` and ``token_id`` for each row of ``places``.

    Only segments that hold a wanted place are opened, and each id is read directly.
    Places beyond the last token, and NULL ones, have no row.
    """
    segments = spark.read.parquet(path)
    spans = segments.join(partition_starts(segments.select("part", "tokens"), "part", "tokens"), "part").withColumn(
        "first", F.col("part_start") + F.col("start_in_part")
    )
    # Cells of one segment's usual length turn the range condition into an equality.
    cell = lambda c: F.floor(c / SEGMENT_TOKENS)
    index = spans.select("part", "start_in_part", "first", "tokens", F.explode(F.sequence(cell(F.col("first")), cell(F.col("first") + F.col("tokens") - 1))).alias("cell"))
    wanted = places.select(F.col("place").cast("bigint").alias("place")).distinct().withColumn("cell", cell(F.col("place")))
    found = wanted.join(index, "cell").where("place >= first and place < first + tokens")
    grouped = found.groupBy("part", "start_in_part").agg(F.collect_list(F.col("place") - F.col("first")).alias("inside"), F.first("first").alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, inside, codes in zip(*(batch.column(i).to_pylist() for i in range(3))):
                segment = Segment(codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + i for i in inside], pa.int64()), pa.array([segment[i] for i in inside], pa.int64())],
                    ["place", "token_id"],
                )

    rows = grouped.join(segments, ["part", "start_in_part"]).select("first", "inside", "codes")
    return rows.mapInArrow(read, "place bigint, token_id bigint")

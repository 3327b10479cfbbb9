"""Concatenate and cut: pack token ids of documents into fixed windows.

Pass one encodes the documents where they lie and writes them with the number of tokens
that precede each one in its partition. The partition totals, one row per task, then give
every document its place in one long sequence of all tokens, which is cut every ``window``
tokens. Only the end of the last window needs padding. No text is moved between executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.llm.tokens import encoded_batches, read_tokenizer
from reportflow.runtime import new_workspace, small_side

WINDOW = 2048
END_ID = 1


def partition_starts(totals: DataFrame, part: str, tokens: str) -> DataFrame:
    """Tokens in all partitions before each one; one row per partition of a written table."""
    by_part = totals.groupBy(part).agg(F.sum(tokens).alias("total"))
    before = F.sum("total").over(Window.orderBy(part)) - F.col("total")
    return small_side(by_part.select(part, before.alias("part_start")))


def write_token_ids(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Write ``doc_id``, the ids (uint32 bytes) and each row's place in its partition."""
    definition = read_tokenizer(tokenizer)
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for rows, ids in encoded_batches(batches, definition, end_id):
            sizes = [len(x) // 4 for x in ids]
            starts = [start := start + n for n in [0, *sizes[:-1]]]
            start += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "part", "start_in_part", "doc_tokens", "ids"],
            )

    schema = f"doc_id {key}, part int, start_in_part bigint, doc_tokens bigint, ids binary"
    encoded = docs.select("doc_id", "text").mapInArrow(encode, schema)
    encoded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut all documents' tokens into windows; one row per piece of a document in a window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or empty text
    holds the end id alone. Repeated rows are packed each on its own. No rows give no pieces.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the window) and ``ids`` (the
    piece's ids as little-endian uint32).
    """
    encoded = write_token_ids(docs, tokenizer, end_id, new_workspace(docs.sparkSession, "packing"))
    placed = encoded.join(partition_starts(encoded, "part", "doc_tokens"), "part").withColumn(
        "place", F.col("part_start") + F.col("start_in_part")
    )
    first, last = (F.floor(x / window) for x in (F.col("place"), F.col("place") + F.col("doc_tokens") - 1))
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    from_ = F.greatest(F.col("sequence_id") * window, F.col("place"))
    to = F.least((F.col("sequence_id") + 1) * window, F.col("place") + F.col("doc_tokens"))
    start, length = from_ - F.col("place"), to - from_
    return pieces.select(
        "doc_id", start.alias("start"), length.alias("length"), "doc_tokens", "sequence_id",
        (from_ - F.col("sequence_id") * window).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed windows themselves with their boundary records.

    One row per ``sequence_id``: ``length``, ``ids`` (uint32 bytes), ``doc_ids`` and
    ``pieces``, the list of (offset, doc_id, start, length) that says which document each
    stretch is from. A window holds at most as many pieces as tokens, so groups are bounded.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    rows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(piece)).alias("p"))
    return rows.select(
        "sequence_id", "length",
        F.aggregate("p", F.lit(b""), lambda whole, x: F.concat(whole, x["ids"])).alias("ids"),
        F.transform("p", lambda x: x["doc_id"]).alias("doc_ids"),
        F.transform("p", lambda x: F.struct(x["offset"], x["doc_id"], x["start"], x["length"])).alias("pieces"),
    )

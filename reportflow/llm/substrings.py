"""Remove passages that documents repeat from documents with smaller ids.

A window of ``WINDOW`` words is a repeat if a document with a smaller id holds it too. Most
windows are unique, so they are found by anchors: shorter windows, hashed only where their
place modulo 7 is 0, 1 or 3. Two places always have a common shift below 7 that brings both
onto such residues (a difference cover), so windows that are equal share an aligned anchor.

1. Count the documents of each anchor; those of two or more mark a bit map of fixed size.
2. Around marked anchors, extend to whole windows and find the smallest document of each.
3. Bring the repeats of each document to its text.

The bit map only saves work: if it fills up, more windows are compared, with equal results.
Repeats within one chunk of documents are settled before the shuffle, so a passage that
very many documents share sends a row per chunk, not per document. Texts longer than a chunk
are worked on in slices.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
# Anchors are told apart by so many bits while they are counted, and mapped to so many bits after.
COUNTED_BITS, MAPPED_BITS = 40, 28
CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
# Two codes for each byte, for two hashes that fail independently.
_BYTE = np.random.default_rng(13).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ZSTD = pa.Codec("zstd", 6)
_SPACE = re.compile(rb"[ \t-\r]")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, ``n`` or more of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def slices(text: bytes, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text, a chunk at a time, each with the number of words before it.

    A slice repeats the last ``overlap`` words of the one before.
    """
    at = before = 0
    while True:
        end, words = at + CHUNK_BYTES, []
        while len(words) <= overlap:
            space = _SPACE.search(text, end)
            end = space.start() if space else len(text)
            words = text[at:end].split()
            if end == len(text):
                yield before, words
                return
            end += CHUNK_BYTES * (len(words) <= overlap)
        yield before, words
        before += len(words) - overlap
        at = at + len(text[at:end].rsplit(None, overlap)[0]) if overlap else end


class Words:
    """The words of several texts in one buffer, with hashes of any run of them.

    ``before`` says how many words of its text precede each part.
    """

    def __init__(self, parts: list[list[bytes]], before: list[int]):
        self.counts, self.before = np.array([len(p) for p in parts], np.int64), np.array(before, np.int64)
        data = np.frombuffer(b" ".join([b" ".join(p) for p in parts if p]), np.uint8)
        spaces = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], spaces + 1]) if len(data) else spaces
        self.ends = np.concatenate([spaces, [len(data)]]) if len(data) else spaces
        self.row = np.repeat(np.arange(len(parts)), self.counts)
        self.place = np.arange(len(self.row)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.data, (self.power, self.inverse) = data, _power_tables(len(data) + 1)
        self.sums: dict[int, np.ndarray] = {}

    def _sums(self, code: int) -> np.ndarray:
        """Running sums of one of the two hashes, made when first asked for."""
        if code not in self.sums:
            sums = self.sums[code] = np.zeros(len(self.data) + 1, np.uint64)
            np.multiply(_BYTE[code][self.data], self.power[: len(self.data)], out=sums[1:])
            np.cumsum(sums, out=sums)
        return self.sums[code]

    def hashes(self, first: np.ndarray, words: int, code: int = 0) -> np.ndarray:
        """Hash of the ``words`` words from each of the places ``first`` of the buffer."""
        start, end = self.starts[first], self.ends[first + words - 1]
        sums = self._sums(code)
        h = (sums[end] - sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def runs(self, words: int) -> np.ndarray:
        """Places at which so many words of one text follow."""
        return np.flatnonzero(self.place + words <= self.counts[self.row])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors."""
        at = self.runs(ANCHOR)
        at = at[np.isin(self.place[at] % PERIOD, COVER)]
        return at, self.hashes(at, ANCHOR) & np.uint64((1 << COUNTED_BITS) - 1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    """Ids and words of the documents, a chunk at a time; a NULL id counts as the largest."""
    ids, parts, before, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_pylist(), batch.column("text")):
            for place, words in slices((text.as_py() or "").encode("utf-8", "replace"), WINDOW - 1):
                ids.append(doc)
                parts.append(words)
                before.append(place)
                size += sum(map(len, words))
                if size >= CHUNK_BYTES:
                    yield np.array(ids), Words(parts, before)
                    ids, parts, before, size = [], [], [], 0
    if ids:
        yield np.array(ids), Words(parts, before)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's anchors with 2 where several of its documents hold them, else 1."""
    for _, words in _chunks(batches):
        at, anchor = words.anchors()
        order = np.argsort(anchor, kind="stable")
        anchor, row = anchor[order], words.row[at][order]
        first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]) != 0)
        if len(first):
            several = np.maximum.reduceat(row, first) > np.minimum.reduceat(row, first)
            yield _batch(anchor=anchor[first].view(np.int64), docs=1 + several.astype(np.int32))


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bit map (uint64 words) of the anchors that two or more documents hold."""
    counted = docs.mapInArrow(_count_anchors, "anchor bigint, docs int").groupBy("anchor").agg(F.sum("docs").alias("docs")).where("docs > 1")
    slot = F.col("anchor").bitwiseAND((1 << MAPPED_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    words = counted.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(1 << (MAPPED_BITS - 6), np.uint64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return found


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, where its words stand that smaller ids hold too.

    A span is a number: its first word times 2^32 and its length.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows to compare (length 0), and those repeated within the chunk."""
        for ids, words in _chunks(batches):
            at, anchor = words.anchors()
            slot = anchor & np.uint64((1 << MAPPED_BITS) - 1)
            marked = np.zeros(len(words.row) + WINDOW, np.int64)
            marked[at] = repeated.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
            marks = np.concatenate([[0], np.cumsum(marked)])
            at = words.runs(WINDOW)
            at = at[marks[at + PERIOD] > marks[at]]
            if not len(at):
                continue
            window, check = words.hashes(at, WINDOW).view(np.int64), (words.hashes(at, WINDOW, 1) >> np.uint64(40)).astype(np.int32)
            doc, place = ids[words.row[at]], words.place[at] + words.before[words.row[at]]
            order = np.lexsort((check, window))
            new = (np.diff(window[order], prepend=~window[order][:1]) != 0) | (np.diff(check[order], prepend=~check[order][:1]) != 0)
            first = np.flatnonzero(new)
            least = np.minimum.reduceat(doc[order], first)
            known = np.empty(len(at), bool)
            known[order] = doc[order] > np.repeat(least, np.diff(first, append=len(at)))
            open_ = ~known
            yield _batch(window=window[open_], check=check[open_], doc_id=doc[open_], start=place[open_].astype(np.int32), length=np.zeros(open_.sum(), np.int32))
            # Neighbouring repeats make one span.
            window, check, at, doc, place = (x[known] for x in (window, check, at, doc, place))
            if len(at):
                first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(words.row[at], prepend=-1) != 0))
                length = np.diff(first, append=len(at)) + WINDOW - 1
                yield _batch(window=window[first], check=check[first], doc_id=doc[first], start=place[first].astype(np.int32), length=length.astype(np.int32))

    found = docs.mapInArrow(windows, "window bigint, check int, doc_id bigint, start int, length int")
    # Rows of one passage are few, one for each chunk that holds it, and are sorted on disk.
    least = F.min(F.when(F.col("length") == 0, F.col("doc_id"))).over(Window.partitionBy("window", "check"))
    repeats = found.withColumn("least", least).where("length > 0 or least < doc_id")
    span = F.col("start") * F.lit(1 << 32) + F.greatest("length", F.lit(WINDOW))
    return repeats.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def _packed(text: pa.Scalar) -> bytes | None:
    """A text's length and compressed bytes; it crosses the network at a third of its size."""
    if not text.is_valid:
        return None
    data = text.as_py().encode("utf-8", "replace")
    return struct.pack("<Q", len(data)) + _ZSTD.compress(data, asbytes=True)


def _unpacked(data: bytes | None) -> str | None:
    return data and pa.decompress(data[8:], struct.unpack_from("<Q", data)[0], "zstd", asbytes=True).decode()


def kept_words(text: str | None, spans: Sequence[Sequence[int]]) -> tuple[str, int, int]:
    """The words outside ``spans`` joined by spaces, the number of words, and of those removed."""
    data = (text or "").encode("utf-8", "replace")
    starts, lengths = np.array(spans).reshape(-1, 2).T
    # Spans that overlap make one.
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order]) if len(starts) else starts
    kept, count, removed = [], 0, 0
    for before, words in slices(data, 0):
        place = np.arange(before, before + len(words))
        span = np.searchsorted(starts, place, "right") - 1
        gone = (span >= 0) & (place < ends[span]) if len(starts) else np.zeros(len(words), bool)
        if gone.any():
            words = [words[i] for i in np.flatnonzero(~gone).tolist()]
        kept += [b" ".join(words)] if words else []
        count, removed = count + len(place), removed + int(gone.sum())
    return b" ".join(kept).decode(), count, removed


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns and rows of ``docs`` with ``kept``, ``n_words`` and ``n_removed``.

    ``docs`` needs ``doc_id`` (a whole number, equal in no two different rows) and ``text``.
    Words end at ASCII white space. Every word of a repeated window is removed; windows are
    judged on the texts as given. NULL and empty texts, and those of fewer than 13 words,
    lose nothing, nor do rows without an id. Columns named like the new ones are replaced.
    """
    new = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    docs = docs.drop(*(f.name for f in new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_unpacked(t.as_py()) for t in batch.column("text")]
            spans = [s.values.to_numpy() if s.is_valid else np.zeros(0, np.int64) for s in batch.column("_spans")]
            parts = [kept_words(t, np.stack([s >> 32, s & 0xFFFFFFFF], 1)) for t, s in zip(texts, spans)]
            kept = [pa.array(c, t) for c, t in zip(zip(*parts), (pa.string(), pa.int64(), pa.int64()))] if parts else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())]
            names = [n for n in batch.schema.names if n != "_spans"]
            given = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*given, *kept], [*names, *(f.name for f in new)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(map(_packed, c), pa.binary()) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    spans = repeated_spans(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"))
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    small = docs.mapInArrow(pack, StructType([StructField(f.name, BinaryType()) if f.name == "text" else f for f in docs.schema.fields]))
    joined = small.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return joined.mapInArrow(run, StructType([*docs.schema.fields, *new]))

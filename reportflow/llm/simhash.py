"""SimHash near-duplicates by deletion-variant signatures.

Two fingerprints that differ in at most ``k`` bits, cut into ``k // 2 + 1`` segments, have
a segment that differs in at most one bit. So each segment is indexed once for every bit
position with that bit taken out: such a pair then shares a variant, and an equality
grouping finds it. Fingerprints that share one are compared in full.

Documents with one fingerprint count once, so exact copies never form pairs. Among the
fingerprints of one variant, a search outward from each still unvisited one gives links
that join all that belong together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.llm.components import connected_components
from reportflow.runtime import materialize, new_workspace

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of a text's shingle hashes, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; one without words, and NULL, gives 0.
    """
    from xxhash import xxh64_intdigest

    w = (text or "").encode("utf-8", "replace").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) > words else [b" ".join(w)]
    h = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    counts = np.zeros(8 * 256, np.int64)
    for part in np.array_split(h, len(h) // 100_000 + 1):
        lanes = part.view(np.uint8).reshape(-1, 8) + (np.arange(8) * 256)
        counts += np.bincount(lanes.ravel(), minlength=8 * 256)
    ones = counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(h), bitorder="little").tobytes(), "little")


_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, fp bigint")


def deletion_variants(fp: Column, max_bits: int = MAX_BITS) -> Column:
    """A key for each left-out bit: the rest of that bit's segment, with the bit's number."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            rest = fp.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))
            if high - low > BITS - 6:  # no room for the number; a clash of hashes only adds a comparison
                keys.append(F.xxhash64(rest, F.lit(bit)))
            else:
                keys.append(F.shiftleft(F.shiftrightunsigned(rest, low), 6).bitwiseOR(F.lit(bit)))
    return F.array(*keys)


def nearby(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all of ``fps`` that such links can connect."""
    links, left = [], np.unique(fps).view(np.uint64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            links += [(int(at.view(np.int64)), int(x)) for x in found.view(np.int64)]
            queue += list(found)
            left = left[~near]
    return links


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fp``) that join all near ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for group in batch.column("fps") for x in nearby(group.values.to_numpy(), max_bits)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Fingerprints are few bytes each but make 64 rows: spread them before, and bring equal
    # variants together before they are listed, as hardly any two meet on the way.
    spread = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    variants = spread.select("fp", F.explode(deletion_variants(F.col("fp"), max_bits)).alias("variant")).repartition("variant")
    groups = variants.groupBy("variant").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    return groups.select("fps").mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` it is linked to.

    ``docs`` needs ``doc_id`` and ``text``. Documents are linked when their fingerprints
    differ in at most ``max_bits`` bits, and links reach over other documents. Texts that
    are NULL or hold no word share fingerprint 0. Repeated rows come back as often as they
    are given. Columns: ``doc_id``, ``fp`` (signed long) and ``component_id``.
    """
    path = new_workspace(docs.sparkSession, "simhash")
    marked = materialize(fingerprints(docs, words), f"{path}/fingerprints")
    firsts = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), f"{path}/distinct")
    roots = connected_components(fingerprint_links(firsts, max_bits))
    rooted = firsts.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")

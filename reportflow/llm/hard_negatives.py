"""Hard negatives for contrastive training, scored exactly by Strassen's multiplication.

An anchor's positives are the rows of its label that score best with it. For each positive,
the hard negatives are the best rows of other labels whose scores lie in a window around a
part of the positive's: close enough to teach something, not so close that they may be
positives without a label.

Anchors are a stated set of rows. A block of them, of bounded size, goes to all tasks, and
each task multiplies it with its candidates tile by tile. Only short lists of the best leave
a task; lists of different tasks are merged. The windows depend on the merged positives, so
a block takes two passes. Candidates never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.llm.neighbours import integer_vectors
from reportflow.runtime import materialize, new_workspace

# Sides up to which matrices are multiplied directly.
LEAF = 32
# Anchors that go to the tasks together, and those multiplied at once.
BLOCK_ANCHORS, TILE_ANCHORS, TILE_ROWS = 16_384, 256, 2_048
# Lowest and highest score of a negative, in hundredths of its positive's.
WINDOW = (30, 90)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters instead of eight.

    Sides of odd length get a row or column of zeros.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class BestLists:
    """For each of ``rows`` lists the ``k`` best (score, id) offered so far, ties to smaller ids."""

    NONE = np.iinfo(np.int64).min

    def __init__(self, rows: int, k: int):
        self.k = k
        self.scores, self.ids = np.full((rows, k), self.NONE), np.zeros((rows, k), np.int64)

    def offer(self, rows: slice, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Merge a tile's allowed scores into some lists. ``ids`` ascend."""
        scores = np.where(allowed, scores, self.NONE)
        # What doesn't reach the last of a full list can't enter it.
        hopeful = np.flatnonzero((scores >= self.scores[rows, -1:]).any(0) & allowed.any(0))
        if not len(hopeful):
            return
        scores, ids = scores[:, hopeful], ids[hopeful]
        if len(ids) > 4 * self.k:
            # All that reach the k-th best score, then those of the smallest ids among them.
            least = ~np.partition(~scores, self.k - 1, axis=1)[:, self.k - 1 : self.k]
            place = np.where(scores > least, 0, np.where(scores == least, np.arange(1, len(ids) + 1), len(ids) + 1))
            top = np.argpartition(place, self.k - 1, axis=1)[:, : self.k]
            scores, ids = np.take_along_axis(scores, top, 1), ids[top]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.ids[rows], ids])
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, id and score of every entry."""
        row, place = np.nonzero(self.scores != self.NONE)
        return row, self.ids[row, place], self.scores[row, place]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of a tile, and ids, labels and scores of its candidates, by ascending id."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(start, TILE_ROWS)
            ids = part.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            vectors = _matrix(part.column("v"), anchors.shape[1])[order].T
            labels = part.column("label").to_numpy()[order]
            for first in range(0, len(anchors), TILE_ANCHORS):
                rows = slice(first, first + TILE_ANCHORS)
                yield rows, ids[order], labels, strassen(anchors[rows], vectors)


def _best(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k)


def _mine_block(data: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, window: tuple[int, int], path: str) -> DataFrame:
    """Positives and their negatives for one block of anchors."""
    matrix = _matrix(anchors.column("v").combine_chunks(), width)
    own, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(len(own), positives)
        for rows, ids, kinds, scores in _tiles(batches, matrix):
            best.offer(rows, scores, ids, (labels[rows, None] == kinds) & (own[rows, None] != ids))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.filled()], ["anchor", "vec_id", "score"])

    found = _best(data.mapInArrow(find_positives, "anchor bigint, vec_id bigint, score bigint"), ["anchor"], positives)
    pairs = materialize(found, f"{path}/positives").orderBy("anchor", "rank").toArrow()
    anchor, place = pairs.column("anchor").to_numpy(), pairs.column("rank").to_numpy() - 1
    score = np.zeros((len(own), positives), np.int64)
    score[anchor, place] = pairs.column("score").to_numpy()
    known = np.zeros(score.shape, bool)
    known[anchor, place] = True

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestLists(len(own), negatives) for _ in range(positives)]
        for rows, ids, kinds, scores in _tiles(batches, matrix):
            other = labels[rows, None] != kinds
            for i, lists in enumerate(best):
                low, high = (score[rows, i, None] * w for w in window)
                lists.offer(rows, scores, ids, other & known[rows, i, None] & (100 * scores >= low) & (100 * scores <= high))
        for i, lists in enumerate(best):
            row, ids, scores = lists.filled()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, np.full(len(row), i + 1), ids, scores)], ["anchor", "place", "vec_id", "score"])

    lists = data.mapInArrow(find_negatives, "anchor bigint, place bigint, vec_id bigint, score bigint")
    mined = _best(lists, ["anchor", "place"], negatives).select("anchor", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = data.sparkSession.createDataFrame(
        pa.table({"anchor": anchor, "place": place + 1, "anchor_id": own[anchor], "positive_id": pairs.column("vec_id"), "positive_score": pairs.column("score")})
    )
    rows = mined.join(F.broadcast(named), ["anchor", "place"])
    return rows.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its ``positives``.

    Both tables hold ``vec_id`` (whole numbers), ``label`` and ``embedding``; other columns are
    ignored. Components x become floor(256 x), and a score is their integer inner product; equal
    scores go to the smaller id. A negative's score lies between ``window`` hundredths of the
    positive's. Rows without a label or with a missing or non-finite component take no part, and
    missing components of shorter vectors count as 0. Rows with the anchor's id are no positives
    of it. Repeated anchors count once, repeated candidates each. An anchor without positives,
    and a positive without negatives, has no row.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark, path = vectors.sparkSession, new_workspace(vectors.sparkSession, "negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    data, asked = (_labelled(x) for x in (vectors, anchors))
    data = materialize(data, f"{path}/vectors")
    size = F.array_max(F.transform("v", F.abs))
    width, largest = data.union(asked).agg(F.max(F.size("v")), F.max(size)).first()
    if not width:
        return spark.createDataFrame([], schema)
    # Sums inside the multiplication may wrap around; only the scores themselves must fit.
    if int(largest or 0) ** 2 * width * 100 >= 2**63:
        raise ValueError(f"components up to {largest} are too large for exact scores in 64 bits")
    # Blocks of equal size, by a hash of the row, so that one is read at a time.
    asked = asked.distinct()
    blocks = -(-asked.count() // BLOCK_ANCHORS) or 1
    asked = materialize(asked.withColumn("block", F.pmod(F.xxhash64("vec_id", "label", "v"), F.lit(blocks))), f"{path}/anchors")
    parts = []
    for i in range(blocks):
        block = asked.where(F.col("block") == i).orderBy("vec_id", "label", "v").toArrow()
        if block.num_rows:
            parts.append(materialize(_mine_block(data, block, width, positives, negatives, window, f"{path}/{i}"), f"{path}/{i}/mined"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def _labelled(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and integer vector ``v`` of the rows that take part."""
    named = vectors.where("label is not null").select(F.struct("vec_id", "label").alias("vec_id"), "embedding")
    return integer_vectors(named).select("vec_id.vec_id", F.col("vec_id.label").cast("bigint").alias("label"), "v")

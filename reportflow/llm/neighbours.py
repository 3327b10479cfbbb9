"""Exact search for the largest inner products as a Voronoi join.

Adding one component to each vector makes all lengths equal, so the largest inner product
becomes the smallest distance. Vectors are then grouped around pivots. Each group's summary
(its size and its smallest and largest distances to the pivot) bounds how near the k-th
neighbour of a query must be and how near a group can come to it. A query is sent only to
the groups that its bound can't rule out, and solved there exactly, in integers.

Groups are cut into blocks of bounded size on both sides, so a vector repeated very often is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportflow.runtime import materialize, new_workspace

SCALE = 256
PIVOTS = 512  # at most
BLOCK_ROWS = 8192  # vectors of a group solved in one task, about
SLICE_ROWS = 256  # queries whose scores a worker holds at a time


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, each component x as floor(256 x); unusable vectors are left out.

    Vectors that are NULL or hold NULL, NaN or infinite components take no part.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, filled up with zeros to ``width``."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Data vectors with the component that gives all of them the length ``longest``."""
    return np.hstack([x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def best_matches(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of each query's ``k`` best in a block, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]
    if largest * len(ids) < 2**53:
        # Doubles are exact here; the place in the block breaks ties.
        key = (queries @ data.T) * len(ids) - np.arange(len(ids))
        key[query_ids[:, None] == ids] = -np.inf
        top = np.argpartition(-key, min(k, len(ids)) - 1, axis=1)[:, :k]
    else:
        scores = queries.astype(np.int64) @ data.astype(np.int64).T
        scores[query_ids[:, None] == ids] = np.iinfo(np.int64).min
        top = np.argsort(~scores, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(queries)), top.shape[1])
    top = top.ravel()
    other = query_ids[row] != ids[top]
    row, top = row[other], top[other]
    return row, ids[top], np.einsum("ij,ij->i", queries[row].astype(np.int64), data[top].astype(np.int64))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest integer inner product for each query.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored. Rows with the
    query's own id are no candidates, and equal scores go to the smaller id. Missing
    components of shorter vectors count as 0. Queries without a candidate have no row.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark, path = vectors.sparkSession, new_workspace(vectors.sparkSession, "neighbours")
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    data = integer_vectors(vectors)
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, width, longest = data.agg(F.count("*"), F.max(F.size("v")), F.max(size)).first()
    if not rows:
        return spark.createDataFrame([], schema)
    count = min(PIVOTS, int(rows**0.5 / 8) + 1)
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("v").toArrow().column("v").combine_chunks()
    pivots = _lifted(_matrix(chosen, width), longest)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_lifted(_matrix(batch.column("v"), width), longest), pivots)
            cell = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(far[np.arange(len(cell)), cell])], ["vec_id", "v", "cell", "radius"]
            )

    grouped = materialize(data.mapInArrow(group, "vec_id bigint, v array<bigint>, cell int, radius double"), f"{path}/groups")
    near = F.row_number().over(Window.partitionBy("cell").orderBy("radius"))
    nearest = grouped.select("cell", "radius").withColumn("n", near).where(F.col("n") <= k + 1).groupBy("cell").agg(F.array_sort(F.collect_list("radius")).alias("nearest"))
    summary = grouped.groupBy("cell").agg(F.count("*").alias("rows"), F.min("radius").alias("low"), F.max("radius").alias("high")).join(nearest, "cell").orderBy("cell").collect()
    cells, low, high = (np.array([s[c] for s in summary]) for c in ("cell", "low", "high"))
    known_cell = np.repeat(np.arange(len(summary)), [len(s["nearest"]) for s in summary])
    known_radius = np.concatenate([s["nearest"] for s in summary])
    blocks = np.array([-(-s["rows"] // BLOCK_ROWS) for s in summary])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the blocks of every group that may hold one of its best."""
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            q = np.pad(_matrix(batch.column("v"), width), ((0, 0), (0, 1)))
            far = _distances(q, pivots[cells])
            reach = np.sort(far[:, known_cell] + known_radius, axis=1)[:, min(k, len(known_radius) - 1)]
            least = np.maximum(far - high, low - far)
            # A little slack for rounding; without k candidates no group is ruled out.
            open_ = (least <= reach[:, None] * (1 + 1e-9) + 1e-6) | (len(known_radius) <= k)
            row, cell = np.nonzero(open_)
            copies = blocks[cell]
            row, cell = np.repeat(row, copies), np.repeat(cell, copies)
            block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            for at in range(0, max(len(row), 1), 20_000):
                part = slice(at, at + 20_000)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(row[part])), batch.column("v").take(pa.array(row[part])),
                        pa.array(cells[cell[part]], pa.int32()), pa.array(block[part], pa.int32()),
                    ],
                    ["vec_id", "v", "cell", "block"],
                )

    # A query that is stored several times is asked once for each of its vectors.
    asked = integer_vectors(queries).distinct()
    per_task = F.pmod(F.xxhash64("vec_id"), F.lit(-(-max(asked.count(), 1) // BLOCK_ROWS))).cast("int")
    routed = asked.mapInArrow(route, "vec_id bigint, v array<bigint>, cell int, block int").withColumn("part", per_task)
    routed = materialize(routed, f"{path}/routed")
    parts = routed.select(F.col("cell").alias("cell"), F.col("part").alias("part")).distinct()
    spread = F.pmod(F.xxhash64("vec_id"), F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells, blocks) for x in pair]), F.col("cell"))).cast("int")
    held = grouped.withColumn("block", spread).join(parts, "cell").select("vec_id", "v", "cell", "block", "part")

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        if asked.num_rows and held.num_rows:
            q, x = (_matrix(t.column("v").combine_chunks(), width) for t in (asked, held))
            own = asked.column("vec_id").to_numpy()
            slices = [slice(at, at + SLICE_ROWS) for at in range(0, len(q), SLICE_ROWS)]
            best = [(own[s], best_matches(q[s], own[s], x, held.column("vec_id").to_numpy(), k)) for s in slices]
            found = [np.concatenate(c) for c in zip(*((ids[row], near, scores) for ids, (row, near, scores) in best))]
        else:
            found = [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["cell", "block", "part"]
    found = routed.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(solve, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

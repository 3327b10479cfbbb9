"""Text quality by gradient-boosted trees over document statistics.

Statistics describe characters, words and lines of the whole text. Trees are grown level by
level on histograms of binned statistics, and kept as arrays: all rows of a batch take one
step down a tree at a time.

The fit uses a bounded sample of labelled rows, so the training table fits the driver at
any size of the corpus; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Labelled rows used for a fit, at most: those with the smallest hashed ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, RATE, BINS, RIDGE = 80, 4, 0.2, 64, 1.0

_SYMBOLS = np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~/", np.uint8)
_STOPS = np.frombuffer(b".,;:!?", np.uint8)


STATISTICS = 19


def statistics(text: str | None) -> list[float]:
    """Shares and means that describe a whole text; all 0 for NULL and empty texts."""
    data = (text or "").encode("utf-8", "replace")
    n = len(data)
    if not n:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    words = data.split()
    w = max(len(words), 1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    return [
        float(x)
        for x in (
            np.log1p(n), upper / n, lower / n, digits / n, counts[128:].sum() / n, counts[_SYMBOLS].sum() / w,
            counts[_STOPS].sum() / w, counts[33] / w, counts[124] / w, counts[37] / w, counts[46] / w,
            lengths.mean(), lengths.std(), lengths.max(), distinct / w, repeats / w,
            len(lines) / w, len(set(lines)) / max(len(lines), 1), (counts[10] + counts[9]) / n,
        )
    ]


@dataclass
class TreeModel:
    """Boosted trees as arrays: node ``i`` of a tree has its children at ``2i+1`` and ``2i+2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right where the statistic is above it
    leaf: np.ndarray  # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> TreeModel:
    """Fit logistic boosting on histograms. Without rows every score is 0.5."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = TreeModel(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), float(np.log(rate / (1 - rate))))
    if not len(y) or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(q, c, "left") for q, c in zip(cuts, x.T)], 1)
    offsets = np.arange(x.shape[1]) * BINS
    trees, margin = [], np.full(len(y), model.base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (x.shape[1] * BINS) + offsets + binned).ravel()
            size = width * x.shape[1] * BINS
            g, h = (np.bincount(cell, np.repeat(v, x.shape[1]), size).reshape(width, -1, BINS).cumsum(2) for v in (slope, weight))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + RIDGE) + (whole_g - g) ** 2 / (whole_h - h + RIDGE) - whole_g**2 / (whole_h + RIDGE)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            cut = np.full(inner, BINS)
            for i, b in enumerate(best):
                f, at = divmod(int(b), BINS)
                if gain[i, f, at] > 1e-6 and at < len(cuts[f]):
                    feature[first + i], threshold[first + i], cut[first + i] = f, cuts[f][at], at
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        at = node - inner
        value = RATE * np.bincount(at, slope, leaves) / (np.bincount(at, weight, leaves) + RIDGE)
        margin += value[at]
        trees.append((feature, threshold, value))
    return TreeModel(*(np.stack(c) for c in zip(*trees)), model.base)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> TreeModel:
    """Fit on documents with a 0/1 ``label`` (``labels``: ``doc_id``, ``label``).

    Labelled ids beyond ``max_rows`` are left out by the order of their hashes. NULL labels
    and ids without a document are ignored.
    """
    sample = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), x], ["label", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    table = rows.select("label", "text").mapInArrow(run, "label int, x array<double>").toArrow()
    x = np.array(table.column("x").to_pylist(), np.float64).reshape(-1, STATISTICS)
    return fit_trees(x, table.column("label").to_numpy().astype(np.float64))


def score(docs: DataFrame, model: TreeModel) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1, for every row.

    Only ``text`` is read; NULL counts as empty. A column named ``score`` is replaced.
    """
    kept = docs.drop("score")
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch.column("text")], np.float64).reshape(-1, STATISTICS)
            values = pa.array(model.scores(x), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "score"])

    return kept.mapInArrow(run, schema)

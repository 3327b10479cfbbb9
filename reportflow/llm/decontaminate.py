"""Find benchmark passages inside documents, allowing for edits.

Cut a document every ``q`` characters. Where a passage of ``m`` characters occurs with at
most ``e`` edits, it covers ``(m - e - q + 1) // q`` whole cuts or more, and each edit spoils
one at most. The others are ``q``-grams of the passage and lie on ``e + 1`` neighbouring
diagonals of the text-by-passage grid. So shared ``q``-grams are counted in overlapping
bands of diagonals, and only bands that reach this number are aligned, within the band, for
the true number of edits.

Long passages are also searched as overlapping parts, each with its own number of edits, so
a quotation that breaks off or has words replaced is found by what it keeps. Short ones
could share too few grams; they are looked up exactly, between word boundaries.

The benchmark is a stated query set: it is searched in blocks of bounded size, each in one
pass over the documents, which never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reportflow.runtime import materialize, new_workspace

Q = 8
EDIT_RATE = 0.05
# Shorter passages occur with edits by chance and are searched exactly.
MIN_CHARS = 40
# Length of the parts of longer passages, and from one part's start to the next.
PART, STEP = 80, 20
# Bytes of passages searched in one pass.
BLOCK_BYTES = 16_000_000
_SLOTS = 22
# Longer texts are searched in slices that overlap by the longest passage.
SLICE = 1 << 15


def normalized(text: str | None) -> bytes:
    """Lower-cased text with single spaces, as UTF-8."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").split())


class PassageIndex:
    """The ``q``-grams of a block of passages, and the parts that are searched: first all
    whole passages, then the pieces of long ones."""

    def __init__(self, passages: list[tuple[int, bytes]], edit_rate: float = EDIT_RATE):
        self.ids = [i for i, _ in passages]
        self.texts = [t for _, t in passages]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.pieces = np.maximum(-((PART - sizes) // STEP) + 1, 0) * (sizes > PART)
        self.first = len(sizes) + np.cumsum(self.pieces) - self.pieces
        self.part_of = np.concatenate([np.arange(len(sizes)), np.repeat(np.arange(len(sizes)), self.pieces)])
        place = np.arange(len(self.part_of)) - self.first[self.part_of]
        whole = np.arange(len(self.part_of)) < len(sizes)
        self.start = np.where(whole, 0, np.minimum(place * STEP, sizes[self.part_of] - PART))
        self.size = np.where(whole, sizes[self.part_of], PART)
        # No more edits than leave one shared gram.
        self.edits = np.minimum((self.size * edit_rate).astype(np.int64), (self.size - 2 * Q + 1) // (Q + 1))
        self.needed = (self.size - self.edits - Q + 1) // Q - self.edits
        self.least = np.minimum(self.needed[: len(sizes)], np.where(self.pieces > 0, self.needed[-1], self.needed[: len(sizes)]))
        grams = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), Q) for t in self.texts]
        codes = np.ascontiguousarray(np.concatenate(grams)).view("<u8").ravel()
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.repeat(np.arange(len(sizes)), sizes - Q + 1)[order]
        self.offset = np.concatenate([np.arange(n - Q + 1) for n in sizes])[order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)

    def shared(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Part and diagonal of each cut of the text that is in a part."""
        codes = np.frombuffer(text, "<u8", len(text) // Q)
        at = np.flatnonzero(self.slots[self._slot(codes)])
        codes = codes[at]
        first, last = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
        counts = last - first
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, offset, at = self.item[entry], self.offset[entry], np.repeat(at * Q, counts)
        enough = np.bincount(item, minlength=len(self.ids))[item] >= self.least[item]
        item, offset, at = item[enough], offset[enough], at[enough]
        parts, diagonals = [item], [at - offset]
        for back in range(-1, PART // STEP + 1):
            piece = offset // STEP - back
            real = np.flatnonzero((piece >= 0) & (piece < self.pieces[item]))
            part = self.first[item[real]] + piece[real]
            inside = offset[real] - self.start[part]
            holds = (inside >= 0) & (inside <= PART - Q)
            parts.append(part[holds])
            diagonals.append((at[real] - inside)[holds])
        return np.concatenate(parts), np.concatenate(diagonals)

    def search(self, text: bytes) -> dict[int, int]:
        """Ids of the passages found in a normalized text, each with its fewest edits.

        Where only pieces of a passage are found, these are the fewest edits in one.
        """
        whole: dict[int, int] = {}
        partly: dict[int, int] = {}
        longest = int((self.size + 2 * self.edits).max()) + Q
        step = max(SLICE, 4 * longest)
        for at in range(0, max(len(text) - longest, 1), step):
            self._search(text[at : at + step + longest], whole, partly)
        return partly | whole

    def _search(self, text: bytes, whole: dict[int, int], partly: dict[int, int]) -> None:
        """Add what a slice holds to the passages found whole and those found in part."""
        part, diagonal = self.shared(text) if len(text) >= Q else ((), ())
        if not len(part):
            return
        band = diagonal // (self.edits[part] + 1)
        # Each band is two widths wide and overlaps the next by one.
        keys = np.concatenate([part, part]), np.concatenate([band, band - 1])
        low, span = int(band.min()) - 1, int(band.max() - band.min()) + 2
        packed, counts = np.unique(keys[0] * span + keys[1] - low, return_counts=True)
        packed = packed[counts >= self.needed[packed // span]]
        # Neighbouring bands are aligned as one: a run of one character matches in very many.
        first = np.flatnonzero(np.diff(packed, prepend=-2) != 1)
        first = np.union1d(first, np.flatnonzero(np.diff(packed // span, prepend=-1)))
        bands = np.diff(first, append=len(packed))
        part, band = np.divmod(packed[first], span)
        for p, b, n in zip(part.tolist(), (band + low).tolist(), bands.tolist()):
            i, most, start = int(self.part_of[p]), int(self.edits[p]), int(self.start[p])
            found = whole if p < len(self.ids) else partly
            # Nothing is fewer than no edits.
            if found.get(self.ids[i]) == 0 or found is partly and self.ids[i] in whole:
                continue
            edits = banded_edits(self.texts[i][start : start + int(self.size[p])], text, b * (most + 1), (n + 1) * (most + 1))
            if edits <= most:
                found[self.ids[i]] = min(edits, found.get(self.ids[i], edits))


class ExactIndex:
    """Passages that are found where they stand between word boundaries."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for i, text in passages:
            self.ids.setdefault(text, []).append(i)
        self.heads = {n: np.unique([self._head(t) for t in self.ids if len(t) == n]) for n in {len(t) for t in self.ids}}

    @staticmethod
    def _head(text: bytes) -> np.uint64:
        return np.frombuffer(text[:8].ljust(8, b"\0"), "<u8")[0]

    def search(self, text: bytes) -> dict[int, int]:
        """Ids of the passages found in a normalized text, each with 0 edits."""
        at = word_edges(text)
        edge = np.zeros(len(text) + 1, bool)
        edge[at] = True
        heads = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)[at].copy().view("<u8").ravel()
        found: set[bytes] = set()
        for n, known in self.heads.items():
            fits = at + n <= len(text)
            fits[fits] = edge[at[fits] + n]
            same = np.isin(heads[fits] & np.uint64((1 << 8 * min(n, 8)) - 1), known)
            found.update(text[a : a + n] for a in at[fits][same].tolist())
        return {i: 0 for t in found for i in self.ids.get(t, ())}


def word_edges(text: bytes) -> np.ndarray:
    """Places in a UTF-8 text that don't lie between two letters or digits."""
    c = np.frombuffer(b" " + text + b"   ", np.uint8)
    word = (c >= 128) | (c >= 48) & (c <= 57) | (c >= 97) & (c <= 122)
    # Signs of Latin-1, general punctuation, and that of Chinese and Japanese.
    two = np.flatnonzero(c == 0xC2)
    three = np.flatnonzero((c[:-1] == 0xE2) & (c[1:] <= 0x81) & (c[1:] >= 0x80) | (c[:-1] == 0xE3) & (c[1:] == 0x80))
    for first, size in ((two, 2), (three, 3)):
        for k in range(size):
            word[first + k] = False
    inside = (c & 0xC0) == 0x80
    return np.flatnonzero(~(word[:-3] & word[1:-2]) & ~inside[1:-2])


def banded_edits(passage: bytes, text: bytes, diagonal: int, width: int) -> int:
    """Fewest edits that turn ``passage`` into a stretch of ``text`` within a band.

    The band holds the ``width`` diagonals from ``diagonal``; the stretch may begin and end
    anywhere in it.
    """
    at = text.find(passage, max(0, diagonal), max(0, diagonal + width - 1 + len(passage)))
    if at >= 0:
        return 0
    left, right = max(0, -diagonal), max(0, diagonal + width + len(passage) - len(text))
    region = b"\xff" * left + text[max(0, diagonal) : diagonal + width + len(passage)] + b"\xff" * right
    chars, columns = np.frombuffer(region, np.uint8), np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        step = cost + (chars[i : i + width] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - columns) + columns
    return int(cost.min())


def _passage_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        text = normalized(row["text"])
        if text:
            if size + len(text) > block_bytes and block:
                yield block
                block, size = [], 0
            block.append((row["item_id"], text))
            size += len(text)
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, min_chars: int = MIN_CHARS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Documents that hold a passage of ``benchmark`` (``item_id``, ``text``).

    Case and white space don't count; up to ``edit_rate`` edits per character are allowed. A
    passage of more than 80 bytes is also found by a part of 80, so by any 100 that a document
    has in common with it. One of less than ``min_chars`` must occur unchanged, between word
    boundaries. Returns ``doc_id``, ``item_id`` and ``edits``, the fewest found in the whole
    passage or else in a part, once per pair and row of ``docs``. NULL and empty texts hold
    none, and NULL and empty passages aren't searched. Equal passages are reported each. Item
    ids are whole numbers and tell passages apart.
    """
    key, item = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id {item}, edits int"

    def scan(block: list[tuple[int, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            long = [p for p in block if len(p[1]) >= max(min_chars, 2 * Q)]
            short = [p for p in block if len(p[1]) < max(min_chars, 2 * Q)]
            indexes = ([PassageIndex(long, edit_rate)] if long else []) + ([ExactIndex(short)] if short else [])
            for batch in batches:
                texts = (normalized(t.as_py()) for t in batch.column("text"))
                found = [(row, *leak) for row, t in enumerate(texts) for index in indexes for leak in index.search(t).items()]
                rows, items, edits = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    path = new_workspace(docs.sparkSession, "leaks")
    parts = [materialize(scan(b), f"{path}/{i}") for i, b in enumerate(_passage_blocks(benchmark, block_bytes))]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)

"""Count the pieces of a unigram tokenizer's best segmentation without building it.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; dynamic
programming keeps the best score and the number of pieces up to it. Ties go to the path
found first from the left, that is, to the longest last piece, as unigram tokenizers do.
A character that no piece covers costs the lowest score less 10 and counts as its UTF-8
bytes (byte fallback).

Scores are sums of doubles over one word: where no piece reaches over the start of a space
or over a line break, the best path of a text is that of its words, and each worker keeps
the counts of words it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Characters, about, of the words whose counts one worker keeps, with 100 for each word.
CACHE_CHARS = 100_000_000
# Longer words hardly recur and aren't kept.
LONG_WORD = 200

_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_counters: dict[int, PieceCounter] = {}


def read_pieces(model: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=model)
    special = lambda i: m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)
    return [(m.id_to_piece(i), m.get_score(i)) for i in range(m.get_piece_size()) if not special(i)]


class PieceCounter:
    """Piece counts of texts for one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        # Where a piece reaches over a word's start, texts are counted whole.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in pieces)
        self.by_line = self.by_word and not any("\n" in p for p, _ in pieces)
        self.seen: dict[str, int] = {}
        self.size = 0

    def best(self, text: str) -> int:
        """Number of pieces on the best path through ``text``, spaces given as ``▁``."""
        n = len(text)
        score, count, done = [0.0] * (n + 1), [0] * (n + 1), 0
        reached = [True] + [False] * n

        def close(upto: int) -> None:
            """Give the ends from ``done`` to ``upto`` their unknown character, if they have one."""
            nonlocal done
            for end in range(done + 1, upto + 1):
                char = text[end - 1]
                if char not in self.single:
                    s = score[end - 1] + self.unknown
                    if not reached[end] or s > score[end]:
                        score[end], count[end], reached[end] = s, count[end - 1] + len(char.encode("utf-8", "replace")), True
            done = max(done, upto)

        for last, (size, value) in self.automaton.iter(text):
            end = last + 1
            if end - 1 > done:
                close(end - 1)
            s = score[end - size] + value
            if not reached[end] or s > score[end]:
                score[end], count[end], reached[end] = s, count[end - size] + 1, True
        close(n)
        return count[n]

    def word(self, word: str) -> int:
        n = self.seen.get(word)
        if n is None:
            n = self.best(word)
            if len(word) <= LONG_WORD:
                if self.size > CACHE_CHARS:
                    self.seen.clear()
                    self.size = 0
                self.seen[word] = n
                self.size += len(word) + 100
        return n

    def count(self, text: str | None) -> int:
        """Pieces of a whole text, with a space put before it; none for NULL or empty text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.best(text)
        if not self.by_line:
            return sum(map(self.word, _CHUNKS.findall(text)))
        return text.count("\n") + sum(sum(map(self.word, _CHUNKS.findall(line))) for line in text.split("\n"))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have 0 tokens; repeated rows are counted each; other columns are
    ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    mark = hash(tuple(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(mark) or _counters.setdefault(mark, PieceCounter(pieces))
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_tokens bigint")

"""Token ids of whole texts, remembered by word.

Byte-pair tokenizers split a text into words before they merge anything. So a text may be cut
before a single space, and between a Latin letter and an ASCII sign or digit, and its parts
encoded on their own. Most parts recur: Arrow cuts a batch of texts and lists its distinct
parts, each worker remembers the ids of those it has seen, and the tokenizer gets new ones only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes, about, after which a worker's memory starts anew; words of the last one are still at hand.
CACHE_BYTES = 40_000_000
# Longer words aren't remembered: they may be whole texts without spaces.
LONG_WORD = 200
# New words encoded in one call.
JOINED_WORDS = 200
# Texts encoded together, by characters, so that a batch of long texts stays small.
CHUNK_CHARS = 4_000_000

# A space with white space (or the end) on both sides belongs to a run that must stay whole.
_UNSAFE = re.compile(r" (?!\S)(?<!\S )")
# Letters up to U+024F but for the dotted capital I, whose lower case ends with a combining mark.
_LETTER_THEN_SIGN = r"([a-zA-Z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([!-@\[-`{-~])"
_CUT = "\0"

_encoders: dict[int, WordEncoder] = {}


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once and shipped to the workers with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encode texts with a tokenizer of the ``tokenizers`` library, as uint32 bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # A special token cuts a text before anything else is done to it, so words joined by it
        # keep their ids; one call for many words costs less than a call for each.
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark = next(((t.content, i) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)), None)
        # Texts with one of these stay whole.
        self.uncut = re.compile("|".join([_UNSAFE.pattern, _CUT, *(re.escape(t.content) for t in added.values())]))
        # Ids by word: those in use and those kept from the time before.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.size = 0

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The worker's encoder for this definition; its memory lasts over tasks."""
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [np.array(x, "<u4").tobytes() for x in ids]

    def _new_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words with their ids; in any order."""
        joined = [] if self.mark is None else [w for w in words if len(w) <= LONG_WORD]
        alone = [w for w in words if self.mark is None or len(w) > LONG_WORD]
        yield from zip(alone, self._ids(alone))
        if joined:
            text, mark = self.mark
            calls = [text.join([*joined[i : i + JOINED_WORDS], ""]) for i in range(0, len(joined), JOINED_WORDS)]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(calls, add_special_tokens=False)]
            flat = np.fromiter(chain.from_iterable(ids), "<u4")
            ends, data = (4 * np.flatnonzero(flat == mark)).tolist(), flat.tobytes()
            yield from zip(joined, [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)])

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each of some distinct words, from memory where it has them."""
        if self.size > CACHE_BYTES:
            self.known, self.size = ({}, self.known[0]), 0
        now, old = self.known
        ids = list(map(now.get, words))
        missing = [w for w, x in zip(words, ids) if x is None]
        new = {w: old[w] for w in missing if w in old}
        new.update(self._new_ids([w for w in missing if w not in new]))
        kept = {w: x for w, x in new.items() if len(w) <= LONG_WORD}
        now.update(kept)
        # An entry takes about 150 bytes besides those of its word and ids.
        self.size += 150 * len(kept) + sum(map(len, kept)) + sum(map(len, kept.values()))
        return [new[w] if x is None else x for w, x in zip(words, ids)]

    def _cut_ids(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of texts that may be cut."""
        cut = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _LETTER_THEN_SIGN, rf"\1{_CUT}\2")
        parts = pc.split_pattern(pc.replace_substring(cut, " ", f"{_CUT} "), _CUT)
        words = parts.values.dictionary_encode()
        ids = pa.array(self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, places, data = ids.take(words.indices).buffers()
        ends = np.frombuffer(places, np.int64)[parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return (bytes(data[a:b]) for a, b in zip(ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian uint32 ids of each text."""
        whole = [self.uncut.search(t) is not None for t in texts]
        uncut = iter(self._ids([t for t, w in zip(texts, whole) if w]))
        cut = iter(self._cut_ids([t for t, w in zip(texts, whole) if not w]) if not all(whole) else ())
        return [next(uncut if w else cut) for w in whole]


def encoded_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the ids of their ``text`` column, each closed by ``end_id``.

    A NULL text counts as empty, so every row has at least one id.
    """
    encoder, end = WordEncoder.of(definition), int(end_id).to_bytes(4, "little")
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and (stop == start or chars + len(texts[stop]) <= CHUNK_CHARS):
                chars += len(texts[stop])
                stop += 1
            yield batch.slice(start, stop - start), [x + end for x in encoder.encode(texts[start:stop])]
            start = stop

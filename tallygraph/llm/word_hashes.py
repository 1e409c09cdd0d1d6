"""Vectorised hashing of words, and of word shingles, over Arrow string columns.

A word is a run of bytes other than ASCII white space.  Texts are hashed many
at a time: every byte contributes a random 64-bit value times a power of an
odd base, so the hash of any span is a difference of two prefix sums.  No
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which keeps the arrays in cache.
RUN_BYTES = 1 << 20
SHINGLE_WORDS = 5

_random = np.random.default_rng(20_260_101)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PLACE = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * RUN_BYTES)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_powers = _Powers()


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def runs(at: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``run_bytes`` each; a longer text is a range of its own."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + run_bytes, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span ``starts[i]:ends[i]`` of ``raw``."""
    _powers.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw] * _powers.up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers.down[starts])


def word_spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more entry than texts)."""
    if not len(raw):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(at), dtype=np.int64)
    space = _IS_SPACE[raw]
    before, after = np.empty(len(raw), dtype=bool), np.empty(len(raw), dtype=bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[at[:-1][at[:-1] < len(raw)]] = True
    after[at[1:] - 1] = True
    before[0] = after[-1] = True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, at)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of five lower-cased words.

    A shorter text counts as one shingle; a text without words has none.
    """
    raw_all, at_all = utf8_parts(texts)
    for first, last in runs(at_all):
        at = at_all[first : last + 1] - at_all[first]
        raw = raw_all[at_all[first] : at_all[last]]
        starts, ends, words_at = word_spans(raw, at)
        words = span_hashes(raw, starts, ends, fold_case=True)
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        joined = np.zeros(n, dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            joined += words[k : k + n] * _PLACE[k]
        joined = mix(joined)
        for a, b in zip(words_at[:-1].tolist(), words_at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield _distinct(joined[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]

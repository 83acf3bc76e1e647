"""Words of many texts as 64-bit hashes, computed over whole Arrow buffers.

A word is identified by its hash: two different words of one corpus share one with a
probability of about (distinct words)^2 / 2^65.  The hashes are the same in every run,
process and machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20
"""Bytes of text that are hashed at once; the working memory is about 50 times as much."""
SLICE = 4 << 20
"""Bytes of text that operators take from a record batch at once."""

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class WordRule:
    """Which bytes of UTF-8 text belong to words, and whether A-Z counts as a-z."""

    separators: frozenset[int]
    fold: bool = True

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        return inside, _BYTE[_LOWER] if self.fold else _BYTE


BETWEEN_SPACES = WordRule(frozenset({0x20, *range(0x09, 0x0E)}))
"""Words are runs without ASCII white space."""

AS_WRITTEN = WordRule(BETWEEN_SPACES.separators, fold=False)
"""The same words with upper and lower case told apart."""

LETTERS_AND_DIGITS = WordRule(frozenset({*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}))
"""Words are runs of a-z, A-Z, 0-9 and every non-ASCII character."""


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if base not in _CACHE or len(_CACHE[base]) < n:
        _CACHE[base] = _powers(base, max(n, SEGMENT + 4096))
    return _CACHE[base][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array, rule: WordRule = BETWEEN_SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, first byte and end of every word, and each text's first word (one more entry than texts)."""
    raw, offsets = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = rule.tables()[0][raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return raw, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, rule: WordRule = BETWEEN_SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry than texts).

    Null and empty texts have no words.
    """
    raw, starts, ends, bounds = word_spans(texts, rule)
    value = rule.tables()[1]
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, first + SEGMENT)))
        piece = raw[first : ends[j - 1]]
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(value[piece] * _cached_powers(_BASE, len(piece)), out=total[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (total[e] - total[s]) * _cached_powers(_BASE_INVERSE, len(piece))[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out), bounds


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most about ``most_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            done = size[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(size, done + most_bytes, side="right")))
            yield batch.slice(row, end - row)
            row = end

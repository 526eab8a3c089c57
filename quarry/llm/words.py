"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters
0x09-0x0D; A-Z count as a-z. Texts are hashed in blocks of about a megabyte,
so temporary memory does not grow with the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_PLACES = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_MULTIPLIER, BLOCK_BYTES * 2)
_DOWN = _powers(pow(_MULTIPLIER, -1, 2**64), BLOCK_BYTES * 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's start and end in them; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (one more entry at the end)."""
    data, bounds = text_bytes(column)
    found, starts = [], []
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data):  # a block ends at white space or with a text, never inside a word
            gaps = np.flatnonzero(_SPACES[data[end : end + 4096]])
            text_end = bounds[np.searchsorted(bounds, end)]
            stop = end + gaps[0] if len(gaps) else end + 4096
            if text_end <= stop:
                end = text_end
                break
            end = min(len(data), stop)
            if len(gaps):
                break
        block = data[at:end]
        up, down = (_UP, _DOWN) if len(block) <= len(_UP) else (_powers(_MULTIPLIER, len(block)), _powers(pow(_MULTIPLIER, -1, 2**64), len(block)))
        solid = ~_SPACES[block]
        cuts = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end)] - at
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        begins[cuts] |= solid[cuts]
        ends[cuts - 1] |= solid[cuts - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.cumsum(_LOWER[block] * up[: len(block)], dtype=np.uint64)
        before = np.where(first > 0, sums[first - 1], np.uint64(0))
        found.append(mix((sums[last] - before) * down[first]))
        starts.append(first + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), bounds)


def shingle_set(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words; a shorter text is one run, no words give none."""
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    total = words[: n - width + 1] * _PLACES[0]
    for k in range(1, width):
        total = total + words[k : n - width + 1 + k] * _PLACES[k]
    return np.unique(mix(total))

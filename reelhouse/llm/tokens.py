"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow string column.

Texts are never copied into Python strings. A word is a run of bytes outside a separator set; its
64-bit hash depends on its bytes only, so equal words agree on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators of words that are runs of non-space characters.
WHITESPACE = b" \t\n\v\f\r"
#: Bytes of text handled at a time, small enough for the work arrays to stay in cache.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 2048
_BLOCK = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Texts(NamedTuple):
    """Bytes of consecutive texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words; text i has the words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch: at most ``limit`` bytes of text and 2,048 rows, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        stop = min(stop, start + PIECE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def texts(column: pa.Array) -> Texts:
    """The bytes of a string column; null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def words(t: Texts, separators: bytes = WHITESPACE) -> Words:
    """Runs of bytes that are no separators, never across two texts."""
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = ~gap[t.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = t.offsets[1:] > t.offsets[:-1]
    heads, tails = t.offsets[:-1][full], t.offsets[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, t.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(_BLOCK, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        factors = np.full((2, size + 1), 1, np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _POWERS[size] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _POWERS[size]


def word_hashes(t: Texts, w: Words, lower: bool = True) -> np.ndarray:
    """A hash of each word's bytes; ``lower`` takes A-Z as a-z."""
    value, out, i = _LOWER if lower else _BYTE, np.empty(len(w.starts), np.uint64), 0
    while i < len(out):
        lo = w.starts[i]
        j = max(i + 1, int(np.searchsorted(w.ends, lo + _BLOCK, "right")))
        power, inverse = _powers(int(w.ends[j - 1] - lo))
        part = value[t.data[lo : w.ends[j - 1]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * power[: len(part)], dtype=np.uint64)])
        at = w.starts[i:j] - lo
        out[i:j] = (sums[w.ends[i:j] - lo] - sums[at]) * inverse[at]
        i = j
    return mix(out)


def window_hashes(h: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words within a text, and their bounds by text.

    A text with fewer words, but not none, has one window of all its words.
    """
    count = np.diff(bounds)
    windows = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], windows)
    end = np.repeat(bounds[1:], windows)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return mix(out), out_bounds

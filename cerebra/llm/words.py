"""Words and word n-grams of whole texts as NumPy hash arrays.

Texts are handled as UTF-8 bytes in blocks of a few megabytes, so memory stays
bounded by the block or the longest single text.  Hashes have 64 bits; the
same words have the same hash in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Separators of plain words: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of a block of texts: bytes [start, end) in ``data``; text i has words bounds[i] to bounds[i + 1]."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power(_STEP, len(raw)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_STEP_INVERSE, len(raw) + 1)[start] + (end - start).astype(np.uint64))


def find_words(texts: list[bytes], separators: np.ndarray) -> Words:
    """All words of the texts, with a hash for each."""
    data = b" ".join([*texts, b""])
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    np.logical_not(separators[raw], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, start, end, np.concatenate([[0], np.searchsorted(start, ends)]), hash_spans(raw, start, end))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; shorter by n - 1 than the input."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[k:k + size]
    return mix(total)


def minimum_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the rightmost smallest value in each window of ``width`` values."""
    size = len(values) - width + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    best, at = values[:size].copy(), np.arange(size)
    for k in range(1, width):
        lower = values[k:k + size] <= best
        best = np.where(lower, values[k:k + size], best)
        at[lower] = np.flatnonzero(lower) + k
    return at


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts, null as empty, come to about BLOCK_BYTES."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.large_binary()).to_pylist()]
        first, size = 0, 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= BLOCK_BYTES:
                yield batch.slice(first, i + 1 - first), texts[first:i + 1]
                first, size = i + 1, 0
        if first < len(texts):
            yield batch.slice(first), texts[first:]

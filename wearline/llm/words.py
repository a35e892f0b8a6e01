"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

Texts are taken from Arrow buffers as one byte array per block of documents, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(7)
_BYTE = _random.integers(1, _MASK, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_PLACE = _random.integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about BLOCK_BYTES: first row, end row,
    their bytes, and where each row starts (one more entry ends the last). Null
    texts have no bytes. A longer text is a block of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words start."""
    solid = ~SPACE[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    starts[edges] = solid[edges]
    ends[:-1] &= ~solid[1:]
    ends[edges[1:] - 1] = solid[edges[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    out = np.empty((2, length + 1), np.uint64)
    out[:, 0] = 1
    out[0, 1:], out[1, 1:] = _BASE, _INVERSE
    return tuple(np.multiply.accumulate(out, axis=1))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, cut out of running sums over the block.
    The inverse powers make it independent of the word's place."""
    powers, inverse = _powers(max(BLOCK_BYTES, 1 << len(data).bit_length() if len(data) > BLOCK_BYTES else 0))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``width``
    words; a text with fewer words has one, of all its words, and a text
    without words has none."""
    for first, end, data, offsets in text_blocks(column):
        if not len(data):
            yield from (np.empty(0, np.uint64) for _ in range(first, end))
            continue
        starts, ends, at = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = sum((words[i : len(words) - width + 1 + i] * _PLACE[i] for i in range(width)), np.uint64(0))
        runs = mix64(runs) if len(words) >= width else np.empty(0, np.uint64)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * _PLACE[width : width + b - a]).sum(dtype=np.uint64)
                yield mix64(np.array([short + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)

"""Whole-column text work in numpy: bytes, words and hashed word windows of many texts at once.

An Arrow string column is one byte buffer with row offsets. Working on that buffer costs a few vector
operations per block of texts instead of Python objects per word. Blocks hold a bounded number of
bytes (one longer text is a block of its own), so memory does not follow the batch size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LONG_SPAN = 64

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class TextBlock:
    """Consecutive texts: `data` holds their UTF-8 bytes, text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks of about `max_bytes`; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHED: dict[int, np.ndarray] = {}


def _cached_powers(base: np.uint64, n: int) -> np.ndarray:
    have = _CACHED.get(int(base))
    if have is None or len(have) < n:
        have = _CACHED[int(base)] = _powers(base, max(n, BLOCK_BYTES + 1))
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, from one running sum; equal spans have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _cached_powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _cached_powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of a block in order: byte spans, and the text each belongs to as bounds into the words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(block: TextBlock, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes that `in_word` (256 flags) marks; a run never crosses into the next text."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = in_word[block.data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cut = block.bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    starts_here[cut] = True
    ends_here[cut] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash of the bytes of every span of a text, as `byte_values` reads them.

    Long spans get a cryptographic hash: from some hundred bytes on, different ones could be written that
    have equal running sums, whatever the multiplier.
    """
    hashes = span_hashes(byte_values[data], starts, ends)
    long = np.flatnonzero(ends - starts > LONG_SPAN)
    if len(long):
        # Bytes that count as equal are written as the first of them.
        _, first, same = np.unique(byte_values, return_index=True, return_inverse=True)
        raw = memoryview(first[same].astype(np.uint8)[data].tobytes())
        digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(starts[long], ends[long], strict=True))
        hashes[long] = np.frombuffer(digests, np.uint64)
    return hashes


def word_hashes(block: TextBlock, words: Words, byte_values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    return text_hashes(block.data, words.starts, words.ends, byte_values)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of `size` consecutive words that lies within one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    starts = np.arange(total) + np.repeat(bounds[:-1] - before, counts)
    return starts, span_hashes(hashes, starts, starts + size)


#: Everything but white space: blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

"""Byte-level BPE token ids of whole blocks of texts.

The split into pre-tokens is done for a block at once with vector operations, and each pre-token's ids
come from a table that remembers the ones seen before; only new pre-tokens go through the BPE merges.
The ids equal those of the tokenizer's own library (special-token strings count as ordinary text).
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from reelrank.llm.textblocks import TextBlock, text_hashes

#: Pre-token pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

SPACE, LETTER, NUMBER, OTHER = range(4)
_SLOTS = 1 << 20
_POOL = 1 << 22


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    out = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, name in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(name, points):
            first, last = ord(points[run.start()]), ord(points[run.end() - 1])
            out[first : last + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    classes = _classes()
    out = classes[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        width = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0xFF >> (width + 1))
        for k in (1, 2, 3):
            more = width > k
            follow = data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F
            point = np.where(more, (point << 6) | follow, point)
        kind = classes[np.minimum(point, 0x10FFFF)]
        for k in range(4):
            here = lead[width > k] + k
            fits = here < len(data)
            out[here[fits]] = kind[width > k][fits]
    return out


def pretoken_starts(block: TextBlock) -> np.ndarray:
    """First byte of every pre-token of the block's texts, in order."""
    data, n = block.data, len(block.data)
    if n == 0:
        return np.zeros(0, np.int64)
    kinds = byte_classes(data)
    text_start = np.zeros(n + 1, bool)
    text_start[block.bounds] = True
    run_start = text_start[:n].copy()
    run_start[1:] |= kinds[1:] != kinds[:-1]
    starts = run_start.copy()
    # A run after white space in the same text: the last white-space character stands apart, and a
    # plain blank there belongs to the run.
    after = np.flatnonzero(run_start[1:] & ~text_start[1:n] & (kinds[:-1] == SPACE)) + 1
    last = after - 1
    for _ in range(3):
        last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
    starts[last] = True
    starts[after[data[after - 1] == 0x20]] = False
    # 's 't 'm 'd 're 've 'll at the start of a pre-token.
    quote = np.flatnonzero(starts & (data == 0x27))
    if len(quote):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = padded[quote + 1], padded[quote + 2]
        same_one = ~text_start[np.minimum(quote + 1, n)]
        same_two = same_one & ~text_start[np.minimum(quote + 2, n)]
        short = same_one & np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = same_two & (((one == 0x72) | (one == 0x76)) & (two == 0x65) | (one == 0x6C) & (two == 0x6C))
        for found, width in ((quote[short], 2), (quote[long], 3)):
            starts[found + 1] = False
            ends = found + width
            starts[ends[ends < n]] = True
    return np.flatnonzero(starts)


@dataclass
class TokenBlock:
    """Ids of a block's texts: text i has ids[id_bounds[i]:id_bounds[i + 1]]. Pre-token j starts at
    byte starts[j] and has counts[j] ids."""

    ids: np.ndarray
    id_bounds: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class BlockEncoder:
    """Encodes text blocks, remembering pre-tokens in a table of fixed size (a slot keeps its latest)."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._first = np.zeros(_SLOTS, np.int64)
        self._count = np.zeros(_SLOTS, np.int64)
        self._pool = np.zeros(_POOL, np.uint32)
        self._used = 0

    def encode_text(self, text: str) -> list[int]:
        return self._bpe.encode_ordinary(text)

    def encode(self, block: TextBlock) -> TokenBlock:
        starts = pretoken_starts(block)
        ends = np.append(starts[1:], len(block.data)) if len(starts) else starts
        keys = text_hashes(block.data, starts, ends)
        slots = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        first, count = self._first[slots], self._count[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        extra = np.zeros(0, np.uint32)
        if len(missing):
            new, sample, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw, sample = block.data.tobytes(), missing[sample]
            encode = self._bpe.encode_ordinary
            found = [encode(raw[a:b].decode("utf-8", "replace")) for a, b in zip(starts[sample], ends[sample], strict=True)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            extra = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
            begins = np.cumsum(sizes) - sizes
            first[missing], count[missing] = begins[back] + _POOL, sizes[back]
        pool = np.concatenate([self._pool, extra]) if len(extra) else self._pool
        id_ends = np.cumsum(count)
        take = np.arange(int(id_ends[-1]) if len(id_ends) else 0) + np.repeat(first - id_ends + count, count)
        ids = pool[take]
        if len(missing):
            if self._used + len(extra) > _POOL:
                self._forget()
            if len(extra) <= _POOL:
                into = (new & np.uint64(_SLOTS - 1)).astype(np.int64)
                self._pool[self._used : self._used + len(extra)] = extra
                # Of several new pre-tokens for one slot the last write wins, in all three arrays alike.
                self._keys[into], self._first[into], self._count[into] = new, begins + self._used, sizes
                self._used += len(extra)
        id_bounds = np.concatenate([[0], id_ends])[np.searchsorted(starts, block.bounds)]
        return TokenBlock(ids, id_bounds, starts, count)


@lru_cache(maxsize=1)
def encoder(tokenizer_dir: str | None = None) -> BlockEncoder:
    """The process's encoder; the folder defaults to the one that TOKENIZER_DIR names."""
    return BlockEncoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))

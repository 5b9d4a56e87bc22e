"""Hashed character n-gram counts of whole texts, as sparse rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from reelrank.llm.textblocks import TextBlock
from reelrank.llm.tokens import LETTER, NUMBER, SPACE, _classes

DIMENSIONS = 1 << 15
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@lru_cache(maxsize=1)
def letters_only() -> np.ndarray:
    """Lower-case letters as they are, everything else as a blank."""
    out = np.full(0x110000, 0x20, np.uint32)
    points = np.flatnonzero(_classes() == LETTER)
    lower = (chr(p).lower() for p in points.tolist())
    out[points] = [ord(c) if len(c) == 1 else p for c, p in zip(lower, points.tolist(), strict=True)]
    return out


@lru_cache(maxsize=1)
def shapes() -> np.ndarray:
    """Kind of character: upper case, other letter, digit, blank; signs stand for themselves."""
    out, kinds = np.arange(0x110000, dtype=np.uint32), _classes()
    out[kinds == LETTER] = ord("a")
    upper = [p for p in np.flatnonzero(kinds == LETTER).tolist() if chr(p).isupper()]
    out[upper] = ord("A")
    out[kinds == NUMBER] = ord("0")
    out[kinds == SPACE] = ord(" ")
    return out


def code_points(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's characters, and where each text begins among them."""
    lead = (block.data & 0xC0) != 0x80
    bounds = np.concatenate([[0], np.cumsum(lead)])[block.bounds]
    return np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), "<u4"), bounds


def gram_rows(block: TextBlock, views: list[tuple[np.ndarray, tuple[int, ...]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: its n-gram buckets and 1 + log of their counts. A view maps characters and names the n's."""
    points, bounds = code_points(block)
    grams: list[tuple[int, np.ndarray]] = []
    for number, (table, sizes) in enumerate(views):
        values = table[points]
        for n in sizes:
            total = np.full(max(len(values) - n + 1, 0), (number * 8 + n) * 0x165667B1 & 0xFFFFFFFF, np.uint32)
            for k in range(n):
                total += values[k : k + len(total)] * _FACTORS[k]
                total ^= total >> np.uint32(15)
            total *= np.uint32(0x2C1B3C6D)
            grams.append((n, (total >> np.uint32(17)).astype(np.int64)))
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        counts = np.bincount(np.concatenate([g[first : max(first, last - n + 1)] for n, g in grams]), minlength=DIMENSIONS)
        found = np.flatnonzero(counts)
        yield found, 1 + np.log(counts[found])


def unit(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.sqrt(values @ values)), 1e-12)

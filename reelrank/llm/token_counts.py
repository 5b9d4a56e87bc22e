"""Token counts that follow edits without encoding a text again.

A document keeps the token count of each of its pre-tokens as the leaves of a segment tree, with sums above
them. An edit re-encodes the pre-tokens that it touches and the ones whose borders may shift, up to the
place where the new split meets the old one, and corrects the sums above these leaves.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.textblocks import text_blocks
from reelrank.llm.tokens import PATTERN, encoder

_PIECES = regex.compile(PATTERN)
Edit = tuple[int, int, str]
EDITS = "array<struct<start: bigint, stop: bigint, new: string>>"
#: Documents edited at once; their leaves are Python lists meanwhile.
EDITED_ROWS = 100


class CountTree:
    """Sums over the leaves: level 0 holds the leaves, each next one the sums of pairs."""

    def __init__(self, counts: np.ndarray):
        self.levels = [counts.astype(np.int64)]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.add.reduceat(below, np.arange(0, len(below), 2)))

    def total(self) -> int:
        return int(self.levels[-1][0]) if len(self.levels[0]) else 0

    def set(self, first: int, last: int, total: int) -> None:
        """Let leaves first .. last - 1 together count `total`; only the sums above them change."""
        self.levels[0][first:last] = 0
        self.levels[0][first] = total
        for below, above in zip(self.levels, self.levels[1:], strict=False):
            first, last = first // 2, (last + 1) // 2
            above[first:last] = np.add.reduceat(below[2 * first : 2 * last], np.arange(0, len(below[2 * first : 2 * last]), 2))


def _touched(text: str, starts: list[int], edits: list[Edit]) -> tuple[int, int, list[str]]:
    """Leaves that these neighbouring edits change, as a range, and the pre-tokens that replace them.

    Splitting goes from left to right and looks at most one character ahead, so it can start one pre-token
    before the touched ones, and from a place where both splits have a border they agree for good. The new
    pre-tokens are cut with the text after them in view, as it decides where white space ends.
    """
    first = max(bisect_right(starts, max(edits[0][0] - 1, 0)) - 2, 0)
    stop, more = edits[-1][1], 2
    parts, at = [], starts[first]
    for a, b, new in edits:
        parts += [text[at:a], new]
        at = b
    new = "".join(parts)
    while True:
        last = bisect_left(starts, stop)
        end = min(last + more, len(starts))
        if end == len(starts):
            return first, end, _PIECES.findall(new + text[stop:])
        pieces = list(_PIECES.finditer(new + text[stop : starts[end] + 1]))
        borders = {m.start() - len(new) + stop: i for i, m in enumerate(pieces)}
        met = next((i for i in range(max(last, first + 1), end) if starts[i] in borders), None)
        if met is not None:
            return first, met, [m.group() for m in pieces[: borders[starts[met]]]]
        more *= 2


def _regions(text: str, starts: list[int], edits: list[Edit]) -> Iterator[tuple[int, int, list[str]]]:
    """The changed ranges of leaves, in order and apart, with their new pre-tokens."""
    edits, group = sorted(edits), []
    for i, edit in enumerate(edits):
        group.append(edit)
        first, last, pieces = _touched(text, starts, group)
        # An edit within reach of the next one is settled together with it.
        if i + 1 < len(edits) and bisect_right(starts, max(edits[i + 1][0] - 1, 0)) - 3 < last:
            continue
        yield first, last, pieces
        group = []


def _count(piece: str) -> int:
    return len(encoder().encode_text(piece))


def count_after(text: str, starts: list[int], counts: np.ndarray, edits: list[Edit]) -> tuple[int, int]:
    """Tokens of `text` after the edits (start, stop, new text), and how many pre-tokens were encoded again."""
    if not starts:
        return _count("".join(new for _, _, new in edits)), 0
    tree, again = CountTree(counts), 0
    for first, last, pieces in _regions(text, starts, edits):
        tree.set(first, max(last, first + 1), sum(map(_count, pieces)))
        again += last - first
    return tree.total(), again


def leaves_after(text: str, starts: list[int], counts: list[int], edits: list[Edit]) -> tuple[str, list[int], list[int]]:
    """The edited text and its leaves, from which the next edits can start."""
    edits = sorted(edits)
    done, at = [], 0
    for a, b, new in edits:
        done += [text[at:a], new]
        at = b
    edited = "".join([*done, text[at:]])
    # Without leaves the whole new text is one region.
    regions = list(_regions(text, starts, edits)) if starts else [(0, 0, _PIECES.findall(edited))]
    new_counts, new_lengths, leaf = [], [], 0
    lengths = np.diff([*starts, len(text)]).tolist()
    for first, last, pieces in regions:
        new_counts += [*counts[leaf:first], *map(_count, pieces)]
        new_lengths += [*lengths[leaf:first], *map(len, pieces)]
        leaf = last
    new_lengths += lengths[leaf:]
    return edited, (np.cumsum(new_lengths) - new_lengths).astype(int).tolist(), new_counts + list(counts[leaf:])


LEAVES = "doc_id long, text string, starts array<int>, counts array<int>"


def stored_counts(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, text, and the first character and token count of each of its pre-tokens.

    Write this once; `edit_stored` carries it on from edit to edit, so no text is encoded whole again.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = encoder().encode(block)
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                pieces = np.searchsorted(found.starts, block.bounds)
                starts = characters[found.starts] - np.repeat(characters[block.bounds[:-1]], np.diff(pieces))
                lists = [pa.ListArray.from_arrays(pa.array(pieces, pa.int32()), pa.array(x.astype(np.int32))) for x in (starts, found.counts)]
                rows = (batch.column(name).slice(block.first, len(block)) for name in ("doc_id", "text"))
                yield pa.RecordBatch.from_arrays([*rows, *lists], ["doc_id", "text", "starts", "counts"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(store, LEAVES)


def edit_stored(stored: DataFrame) -> DataFrame:
    """What `stored_counts` would return for the edited texts, from its rows with a column `edits`.

    Only pre-tokens that the edits touch or shift are encoded. The sum of `counts` is the number of tokens.
    A null text without edits stays null.
    """

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), EDITED_ROWS):
                rows = batch.slice(first, EDITED_ROWS).to_pylist()
                for row in rows:
                    if edits := row.pop("edits"):
                        changes = [(e["start"], e["stop"], e["new"]) for e in edits]
                        row["text"], row["starts"], row["counts"] = leaves_after(row["text"] or "", row["starts"], row["counts"], changes)
                yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field(c) for c in ("doc_id", "text", "starts", "counts")]))

    return stored.select("doc_id", "text", "starts", "counts", F.col("edits").cast(EDITS).alias("edits")).mapInArrow(edit, LEAVES)


def token_counts(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_tokens_edited and n_reencoded.

    `documents` has doc_id, text and edits, an array of (start, stop, new) in characters of the text, which
    must not overlap. A null text is empty, null edits are none. Repeated rows get equal counts; other
    columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = batch.column("edits")
            for block in text_blocks(batch.column("text")):
                found = encoder().encode(block)
                n = np.diff(found.id_bounds)
                after, again = n.copy(), np.zeros(len(block), np.int64)
                pieces = np.searchsorted(found.starts, block.bounds)
                for i in np.flatnonzero(edits.slice(block.first, len(block)).value_lengths().fill_null(0).to_numpy()):
                    data = block.data[block.bounds[i] : block.bounds[i + 1]]
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    starts = characters[found.starts[pieces[i] : pieces[i + 1]] - block.bounds[i]].tolist()
                    changes = [(e["start"], e["stop"], e["new"]) for e in edits[block.first + int(i)].as_py()]
                    after[i], again[i] = count_after(data.tobytes().decode(), starts, found.counts[pieces[i] : pieces[i + 1]], changes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), *(pa.array(x, pa.int64()) for x in (n, after, again))],
                    ["doc_id", "n_tokens", "n_tokens_edited", "n_reencoded"],
                )

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.col("edits").cast(EDITS).alias("edits"),
    )
    return rows.mapInArrow(count, "doc_id long, n_tokens long, n_tokens_edited long, n_reencoded long")

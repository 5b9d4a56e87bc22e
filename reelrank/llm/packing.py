"""Best-fit packing of tokenised documents into training sequences of fixed length.

Lengths are integers up to the sequence length, so the packing problem is its histogram, however many
documents there are. The driver plans on that histogram alone: it cuts the sorted large lengths into
groups of equal cardinality and rounds each group up to its longest, so that only a few sizes are left;
fills sequences by the best combinations of those sizes; puts the actual lengths back in place of the
rounded ones; and lets the small documents go, largest first, where they leave the least room. The plan
says which ranks of each length go where, and Spark deals the documents out by it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import settle
from reelrank.llm.textblocks import text_blocks
from reelrank.llm.tokens import encoder

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
GROUPS = 2048

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class Slot(NamedTuple):
    """Documents first_rank .. first_rank + count - 1 of this length go to as many sequences, from
    first_sequence on, each at `offset`."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> list[Slot]:
    """Place histogram[length] documents of every length from 1 to `capacity`, each in one slot."""
    slots: list[Slot] = []
    next_rank: dict[int, int] = defaultdict(int)
    opened = 0
    room: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # free tokens: (first sequence, count)

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append(Slot(length, next_rank[length], count, sequence, offset))
        next_rank[length] += count

    large = [(n, histogram[n]) for n in sorted(histogram, reverse=True) if n > capacity // 4 and histogram[n] > 0]
    sizes, runs = _group_up(large, groups)
    for members, times in _configurations(sizes, [sum(c for _, c in r) for r in runs], capacity):
        done = 0
        while done < times:
            step = min([times - done, *(runs[g][0][1] for g in members if members.count(g) == 1)])
            # A group that is in the sequence twice serves both places from one run where it can.
            for g in {g for g in members if members.count(g) > 1}:
                step = min(step, max(1, runs[g][0][1] // members.count(g)))
            offset = 0
            for g in members:
                taken = step
                length, count = runs[g][0]
                if count < taken:
                    taken = count
                place(length, taken, opened, offset)
                runs[g][0] = (length, count - taken)
                if count == taken:
                    runs[g].popleft()
                offset += length
            room[capacity - offset].append((opened, step))
            opened += step
            done += step

    for length in sorted((n for n in histogram if n <= capacity // 4), reverse=True):
        left = histogram[length]
        while left:
            free = next((r for r in range(length, capacity + 1) if room.get(r)), None)
            if free is None:
                fresh = -(-left // (capacity // length))
                room[capacity].append((opened, fresh))
                opened += fresh
                free = capacity
            sequence, count = room[free].popleft()
            taken = min(left, count)
            place(length, taken, sequence, capacity - free)
            room[free - length].append((sequence, taken))
            if count > taken:
                room[free].appendleft((sequence + taken, count - taken))
            left -= taken
    return slots


def _group_up(lengths: list[tuple[int, int]], groups: int) -> tuple[list[int], list[deque[tuple[int, int]]]]:
    """Cut the descending lengths into groups of equal cardinality: each group's longest, and its runs."""
    total = sum(count for _, count in lengths)
    each = max(1, -(-total // groups))
    sizes: list[int] = []
    runs: list[deque[tuple[int, int]]] = []
    filled = each
    for length, count in lengths:
        while count:
            if filled == each:
                sizes.append(length)
                runs.append(deque())
                filled = 0
            taken = min(count, each - filled)
            runs[-1].append((length, taken))
            filled += taken
            count -= taken
    return sizes, runs


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Combinations of at most three sizes that fill a sequence best, and how often each is used.

    The largest size left always goes first, as it has the fewest partners.
    """
    left, shrinking = list(counts), [-size for size in sizes]
    following = list(range(len(sizes) + 1))  # leads past the groups that are used up

    def largest(room: int, start: int) -> int:
        """The first group from `start` on that fits the room and has documents left."""
        g = max(start, bisect_left(shrinking, -room))
        while g < len(sizes) and not left[g]:
            if following[g] == g:  # only its last one is in use just now
                g += 1
            else:
                following[g] = following[following[g]]
                g = following[g]
        return g

    for first in range(len(sizes)):
        while left[first]:
            left[first] -= 1
            best, fill, free = (), 0, capacity - sizes[first]
            g = largest(free, first)
            while g < len(sizes) and fill < free and 2 * sizes[g] > fill:
                left[g] -= 1
                third = largest(free - sizes[g], g)
                left[g] += 1
                members = (g, third) if third < len(sizes) else (g,)
                if sum(sizes[h] for h in members) > fill:
                    best, fill = members, sum(sizes[h] for h in members)
                g = largest(free, g + 1)
            left[first] += 1
            members = (first, *best)
            times = min(left[g] // members.count(g) for g in members)
            for g in members:
                left[g] -= times
                if not left[g]:
                    following[g] = g + 1
            yield members, times


def tokenise_pieces(documents: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of every document, its ids closed by the end-of-text id.

    A document of more than `capacity` ids is cut from its end, so that only its first piece is shorter.
    `part` and `nth` number the pieces of one length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                found = encode(block)
                raw = memoryview(found.ids.astype("<u4").tobytes())
                end = np.array([END_OF_TEXT], "<u4").tobytes()
                rows: list[tuple] = []
                for i in range(len(block)):
                    first, last = found.id_bounds[i] * 4, found.id_bounds[i + 1] * 4
                    n = int(last - first) // 4 + 1
                    start, piece, length = 0, 0, n % capacity or capacity
                    while start < n:
                        here = raw[first + 4 * start : min(last, first + 4 * (start + length))]
                        crc = zlib.crc32(here)
                        if start + length == n:
                            crc = zlib.crc32(end, crc)
                        rows.append((block.first + i, piece, start, length, crc, seen[length]))
                        seen[length] += 1
                        start, piece, length = start + length, piece + 1, capacity
                row, piece, start, length, crc, nth = map(np.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64()), pa.array(np.full(len(row), part), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to a written table of pieces (`length`, `part`, `nth`)."""
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_packing(histogram, capacity) or [Slot(0, 0, 0, 0, 0)],
        "length long, first_rank long, count long, first_sequence long, offset long",
    )
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The plan's size depends on the sequence length, not on the number of documents.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("count")),
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise `documents` (doc_id, text) and pack them into sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset; the pieces of a
    sequence fill it from offset 0 without gaps. A null or empty text is one piece holding only the
    end-of-text id. Repeated rows are packed once each, and null ids are carried. Other columns are
    ignored, and an empty table gives an empty result.
    """
    return pack_pieces(settle(tokenise_pieces(documents, capacity, tokenizer_dir), "pieces"), capacity)

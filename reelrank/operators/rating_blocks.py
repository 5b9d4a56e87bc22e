"""Alternating fits over rating rows that lie in blocks, once by user and once by movie.

The rows are packed once. In a step only the fixed side's factors travel, each to the blocks with rows of its
user or movie, and every block adds up and solves its own ids with numpy. Rows of a very busy user or movie are
shared by several blocks; each block adds up its share, and these few sums are put together in the driver.

What a step writes is deleted when the next one has replaced it, so the disk space that a fit takes follows
the number of rating rows, not that of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import drop_checkpoint, shared_root, short_lived_shuffles

#: Rows of a block, and the least number of blocks.
ROWS_PER_BLOCK = 5_000_000
LEAST_BLOCKS = 12
#: Blocks with fewer rows than this on average share tasks, which take longer to start than to run.
ROWS_PER_TASK = 100_000
#: A user or movie with more rows is shared by blocks.
ROWS_PER_SHARE = 1_000_000
#: Numbers that one id may send to all blocks at once; longer factors travel to some of the blocks at a time.
#: Up to rank 60 each time has work for LEAST_BLOCKS tasks.
SENT_AT_ONCE = 60 * LEAST_BLOCKS
#: Numbers of gathered factors that a task holds at once.
GATHERED = 1 << 22

SIDES = ("user_id", "movie_id")
#: From the sums of several ids (``f f'``, ``rating * f`` and row counts) to their equations: matrices and right sides.
System = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: From the fixed factors and ratings of ids with equally many rows, fewer than factors, to these ids' factors.
FewRows = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Numbers to add up over all ids, from their new factors and the sums above.
Tally = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_PRIME = (1 << 31) - 1
_RECORD = ("ids", "counts", "index", "rating", "routes", "sizes")
_STATE = "block int, ids binary, features binary, routes binary, sizes binary, shared binary, tally binary"


@dataclass(frozen=True)
class Shared:
    """Ids whose rows are shared by blocks, ascending, and by how many."""

    ids: np.ndarray
    shares: np.ndarray

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``ids`` are shared, and their places here."""
        if not len(self.ids):
            return np.zeros(len(ids), bool), np.zeros(len(ids), np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return self.ids[at] == ids, at


@dataclass(frozen=True)
class Layout:
    """The packed rows, ``side, block`` and what a step needs of each block."""

    records: DataFrame
    shared: tuple[Shared, Shared]
    n_blocks: int
    #: Whether each block is to be a task of its own.
    apart: bool


@dataclass(frozen=True)
class Factors:
    """One side's factors: those of each block, and those of the shared ids."""

    blocks: DataFrame
    shared: np.ndarray
    side: int
    rank: int


def _mixed(ids: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    return ids % _PRIME * 48271 % _PRIME % n


def _block(own: np.ndarray, other: np.ndarray, shared: Shared, n_blocks: int) -> np.ndarray:
    """The block of each row on the side of ``own``; a shared id's rows are dealt by the other id."""
    block = _mixed(own, n_blocks)
    busy, at = shared.find(own)
    if busy.any():
        block[busy] = (block[busy] + _mixed(other[busy], shared.shares[at[busy]])) % n_blocks
    return block


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplaned(parts: pa.ChunkedArray, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    arrays = (np.frombuffer(p.as_buffer(), np.uint8).reshape(width, -1).T for p in parts)
    return np.concatenate([np.ascontiguousarray(a).view(dtype)[:, 0] for a in arrays])


def _dealer(shared: tuple[Shared, Shared], n_blocks: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= 20_000 * n_blocks:
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if n:
            yield pa.Table.from_batches(held)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            ids, rating = [rows[c].to_numpy() for c in SIDES], rows["rating"].to_numpy()
            for side in (0, 1):
                own, other = ids[side], ids[1 - side]
                block = _block(own, other, shared[side], n_blocks)
                order = np.argsort(block, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
                    cells = [[_planes(x[part])] for x in (own, other, rating)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([side], pa.int32()), pa.array([block[part[0]]], pa.int32()), *(pa.array(c, pa.binary()) for c in cells)],
                        ["side", "block", "own", "other", "rating"],
                    )

    return deal


def _packer(shared: tuple[Shared, Shared], n_blocks: int):
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        side, block = (k.as_py() for k in key)
        own, other, rating = _unplaned(table["own"], np.int64), _unplaned(table["other"], np.int64), _unplaned(table["rating"], np.float32)
        ids, at, counts = np.unique(own, return_inverse=True, return_counts=True)
        # Ids with equally many rows lie together, as they are solved at once.
        by_count = np.argsort(counts, kind="stable")
        place = np.argsort(by_count)
        order = np.argsort(place[at], kind="stable")
        # Factors arrive by the block that sends them and then by id; those of shared ids follow.
        others, wanted = np.unique(other, return_inverse=True)
        busy, known = shared[1 - side].find(others)
        plain = np.flatnonzero(~busy)
        arrival = np.empty(len(others), np.int64)
        arrival[plain[np.lexsort((others[plain], _mixed(others[plain], n_blocks)))]] = np.arange(len(plain))
        arrival[busy] = len(plain) + known[busy]
        # To which blocks each id's factors go.
        there = np.unique(_block(other, own, shared[1 - side], n_blocks) * len(ids) + at)
        there = there[~shared[side].find(ids)[0][there % len(ids)]]
        sizes = np.bincount(there // len(ids), minlength=n_blocks)
        packed = (
            ids[by_count], counts[by_count], arrival[wanted][order].astype(np.int32), rating[order],
            place[there % len(ids)].astype(np.int32), sizes,
        )
        return pa.table([pa.array([side], pa.int32()), pa.array([block], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], ["side", "block", *_RECORD])

    return pack


def lay_out(rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, rows_per_share: int = ROWS_PER_SHARE) -> Layout:
    """Pack ``user_id, movie_id, rating`` rows (copies count); the result is to be dropped with :func:`drop`."""
    shared_root(rows.sparkSession)
    rows = rows.select(*(F.col(c).cast("bigint").alias(c) for c in SIDES), F.col("rating").cast("float").alias("rating")).where("rating IS NOT NULL")
    with short_lived_shuffles(rows.sparkSession):
        n_rows = rows.count()
        n_blocks = max(LEAST_BLOCKS, -(-n_rows // rows_per_block))
        shared = []
        for side in SIDES:
            busy = rows.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_share).orderBy(side).collect()
            shares = [min(n_blocks, -(-n // rows_per_share)) for _, n in busy]
            shared.append(Shared(np.array([i for i, _ in busy], np.int64), np.array(shares, np.int64)))
        both = (shared[0], shared[1])
        dealt = rows.mapInArrow(_dealer(both, n_blocks), "side int, block int, own binary, other binary, rating binary")
        schema = "side int, block int, " + ", ".join(f"{c} binary" for c in _RECORD)
        return Layout(dealt.groupBy("side", "block").applyInArrow(_packer(both, n_blocks), schema).checkpoint(), both, n_blocks, n_rows >= ROWS_PER_TASK * n_blocks)


def _alike(counts: np.ndarray, rank: int) -> Iterator[tuple[int, int, int]]:
    """Some ids at a time, all with equally many rows: the first id, the end, and that number."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [len(counts)]]) if len(counts) else np.zeros(1, int)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        n = int(counts[low])
        step = max(1, GATHERED // (n * rank))
        for first in range(low, high, step):
            yield first, min(high, first + step), n


def _sums(features: np.ndarray, index: np.ndarray, rating: np.ndarray, counts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some ids at a time, all with equally many rows: ``f f'`` and ``rating * f``, summed over their rows."""
    rank = features.shape[1]
    rows = np.concatenate([[0], np.cumsum(counts)])
    for first, last, n in _alike(counts, rank):
        gram, toward = np.zeros((last - first, rank, rank)), np.zeros((last - first, rank))
        # More than one part only where a single id has very many rows.
        part = n if last - first > 1 else max(1, GATHERED // rank)
        for start in range(0, n, part):
            here = slice(rows[first] + start, rows[last] if last - first > 1 else min(rows[last], rows[first] + start + part))
            f = features[index[here]].astype(np.float64).reshape(last - first, -1, rank)
            gram += f.transpose(0, 2, 1) @ f
            toward += (rating[here].astype(np.float64).reshape(last - first, 1, -1) @ f)[:, 0]
        yield slice(first, last), gram, toward


def _of_few(features: np.ndarray, index: np.ndarray, rating: np.ndarray, counts: np.ndarray, few: FewRows) -> np.ndarray:
    """The factors of ids that all have fewer rows than factors."""
    rank = features.shape[1]
    out, rows = np.zeros((len(counts), rank), np.float32), np.concatenate([[0], np.cumsum(counts)])
    for first, last, n in _alike(counts, rank):
        here = slice(rows[first], rows[last])
        out[first:last] = few(features[index[here]].astype(np.float64).reshape(-1, n, rank), rating[here].astype(np.float64).reshape(-1, n))
    return out


def _solved(system: System, gram: np.ndarray, toward: np.ndarray, count: np.ndarray) -> np.ndarray:
    matrices, right = system(gram, toward, count)
    return np.linalg.solve(matrices, right[:, :, None])[:, :, 0].astype(np.float32)


def _sender(rank: int, n_blocks: int, wave: int, waves: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                features = np.frombuffer(row["features"], np.float32).reshape(-1, rank)
                ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
                for to, some in enumerate(np.split(np.frombuffer(row["routes"], np.int32), ends[:-1])):
                    if len(some) and to % waves == wave:
                        columns = [pa.array([to], pa.int32()), pa.array([row["block"]], pa.int32()), pa.array([features[some].tobytes()], pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["to", "from", "cells"])

    return send


def _solver(fixed: np.ndarray, shared: Shared, rank: int, system: System, tally: Tally | None, few: FewRows | None):
    def solve(key: tuple, record: pa.Table, arrived: pa.Table) -> pa.Table:
        read = lambda name, dtype: np.frombuffer(record[name][0].as_buffer(), dtype)
        ids, counts = read("ids", np.int64), read("counts", np.int64)
        cells = [np.frombuffer(c.as_buffer(), np.float32).reshape(-1, rank) for c in arrived.sort_by("from")["cells"]]
        features = np.concatenate([*cells, fixed])
        busy = shared.find(ids)[0]
        index, rating = read("index", np.int32), read("rating", np.float32)
        out, total, kept = np.zeros((len(ids), rank), np.float32), 0, []
        # Ids lie in order of their numbers of rows. A shared id may have few here and more elsewhere.
        light = int(np.searchsorted(counts, rank)) if few and not busy[counts < rank].any() else 0
        if light:
            out[:light] = _of_few(features, index, rating, counts[:light], few)
        done = int(counts[:light].sum())
        for some, gram, toward in _sums(features, index[done:], rating[done:], counts[light:]):
            some = slice(some.start + light, some.stop + light)
            count, mine = counts[some].astype(np.float64), busy[some]
            kept += [np.concatenate([[i], g.ravel(), t, [n]]) for i, g, t, n in zip(shared.find(ids[some][mine])[1], gram[mine], toward[mine], count[mine], strict=True)]
            gram, toward, count = gram[~mine], toward[~mine], count[~mine]
            x = _solved(system, gram, toward, count)
            out[np.arange(some.start, some.stop)[~mine]] = x
            if tally and len(x):
                total = total + tally(x, gram, toward, count)
        # The features of shared ids are left empty here.
        blobs = [record["ids"][0].as_py(), out.tobytes(), record["routes"][0].as_py(), record["sizes"][0].as_py(), np.array(kept, np.float64).tobytes(), np.array(total, np.float64).tobytes()]
        return pa.table([pa.array([key[0].as_py()], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)], ["block", "ids", "features", "routes", "sizes", "shared", "tally"])

    return solve


def begin(layout: Layout, side: int, start: Callable[[DataFrame], DataFrame], rank: int) -> Factors:
    """One side's factors as ``start`` gives them: ``id, features`` for a table of ``id``."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cells in zip(batch.column("block"), batch.column("ids"), strict=True):
                own = np.frombuffer(cells.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), block.as_py(), np.int32)), pa.array(own)], ["block", "id"])

    def fill(key: tuple, record: pa.Table, given: pa.Table) -> pa.Table:
        given = given.sort_by("id")
        features = np.array(given["features"].combine_chunks().flatten(), np.float32).reshape(-1, rank)
        own = np.frombuffer(record["ids"][0].as_buffer(), np.int64)
        blobs = [record["ids"][0].as_py(), features[np.searchsorted(given["id"].to_numpy(), own)].tobytes(), record["routes"][0].as_py(), record["sizes"][0].as_py(), b"", b""]
        return pa.table([pa.array([key[0].as_py()], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)], ["block", "ids", "features", "routes", "sizes", "shared", "tally"])

    with short_lived_shuffles(layout.records.sparkSession):
        mine = layout.records.where(F.col("side") == side).select("block", "ids", "routes", "sizes")
        placed = mine.select("block", "ids").mapInArrow(ids, "block int, id long")
        given = placed.join(start(placed.select("id")), "id")
        blocks = mine.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(fill, _STATE).checkpoint()
        few = layout.records.sparkSession.createDataFrame([(int(i),) for i in layout.shared[side].ids], "id long")
        shared = sorted(start(few).collect()) if len(layout.shared[side].ids) else []
    return Factors(blocks, np.array([r.features for r in shared], np.float32).reshape(-1, rank), side, rank)


def step(layout: Layout, fixed: Factors, system: System, tally: Tally | None = None, few: FewRows | None = None) -> tuple[Factors, np.ndarray]:
    """The other side's factors, given one side's, and the sum of ``tally`` over all ids.

    ``few`` is a shorter way to what ``system`` gives for ids with few rows, which ``tally`` then leaves out.
    """
    side, rank = 1 - fixed.side, fixed.rank
    waves = -(-rank * layout.n_blocks // SENT_AT_ONCE)
    solve, solved = _solver(fixed.shared, layout.shared[side], rank, system, tally, few), []
    with short_lived_shuffles(layout.records.sparkSession):
        for wave in range(waves):
            arrived = fixed.blocks.mapInArrow(_sender(rank, layout.n_blocks, wave, waves), "to int, from int, cells binary")
            mine = layout.records.where((F.col("side") == side) & (F.col("block") % waves == wave)).drop("side")
            if layout.apart:
                mine, arrived = mine.repartitionById(layout.n_blocks, F.col("block")), arrived.repartitionById(layout.n_blocks, F.col("to"))
            solved.append(mine.groupBy("block").cogroup(arrived.groupBy("to")).applyInArrow(solve, _STATE).checkpoint())
        blocks = solved[0]
        for more in solved[1:]:
            blocks = blocks.union(more)
        found = blocks.select("block", "shared", "tally").orderBy("block").collect()
    total = sum((np.frombuffer(r.tally) for r in found), np.zeros(1))
    sums = np.zeros((len(layout.shared[side].ids), rank * rank + rank + 1))
    for row in np.concatenate([np.frombuffer(r.shared).reshape(-1, sums.shape[1] + 1) for r in found]):
        sums[int(row[0])] += row[1:]
    gram, toward, count = sums[:, : rank * rank].reshape(-1, rank, rank), sums[:, rank * rank : -1], sums[:, -1]
    shared = _solved(system, gram, toward, count)
    if tally and len(shared):
        total = total + tally(shared, gram, toward, count)
    return Factors(blocks, shared, side, rank), total


def factor_rows(layout: Layout, factors: Factors) -> DataFrame:
    """The factors as a table ``id, features``."""
    rank, shared, own = factors.rank, layout.shared[factors.side], factors.shared

    def rows(ids: np.ndarray, features: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * rank), pa.array(features.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(ids), lists], ["id", "features"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells, values in zip(batch.column("ids"), batch.column("features"), strict=True):
                ids, features = np.frombuffer(cells.as_buffer(), np.int64), np.frombuffer(values.as_buffer(), np.float32).reshape(-1, rank)
                plain = ~shared.find(ids)[0]
                yield rows(ids[plain], features[plain])

    table = factors.blocks.select("ids", "features").mapInArrow(unpack, "id long, features array<float>")
    if len(own):
        few = [(int(i), [float(x) for x in f]) for i, f in zip(shared.ids, own, strict=True)]
        table = table.union(table.sparkSession.createDataFrame(few, "id long, features array<float>"))
    return table


def drop(*made: Layout | Factors) -> None:
    """Delete the files of layouts and factors that are no longer needed."""
    for x in made:
        drop_checkpoint(x.records if isinstance(x, Layout) else x.blocks)

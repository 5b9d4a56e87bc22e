"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

The codebooks are fitted by Lloyd's rounds (assign every part to its nearest entry, move each entry to the mean
of its parts) in whole numbers, so the result is the same however the rows are spread. The assignment walks two
trees at once. One, built once over the parts of a block of vectors, keeps the bounding box, number and
sum of the parts below each node; the other holds the entries. Where the boxes show that one entry is nearest to
everything below a node, its cached sum is added in one step; entries that are farther than another one can be
are dropped for all below; only leaves that stay uncertain compare distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import settle

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
LEAF = 16
#: Vector components in one block of trees: a few megabytes.
BLOCK_VALUES = 1 << 18
#: Labels whose totals are few enough to send to every task.
FEW_LABELS = 100_000
#: Copies of the other labels' totals, over which a label's rows are spread.
SPREAD = 16

_HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), np.uint8).reshape(256, 2)


def node_starts(n: int, level: int) -> np.ndarray:
    """First point of each of the 2^level nodes into which n points are halved again and again."""
    return np.arange(1 << level, dtype=np.int64) * n >> level


@dataclass
class BoxTree:
    """Points in tree order and, for every level from the root, the box and the sum of each node's points."""

    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]

    @property
    def depth(self) -> int:
        return len(self.low) - 1


def build_tree(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, BoxTree]:
    """Halve the points at the median of their widest side down to about `leaf`; also their order in the tree."""
    n = len(points)
    depth = max((n // leaf).bit_length() - 1, 0)
    order = np.arange(n)
    for level in range(depth):
        starts = node_starts(n, level)
        here = points[order]
        widest = np.argmax(np.maximum.reduceat(here, starts) - np.minimum.reduceat(here, starts), axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(np.append(starts, n)))
        order = order[np.lexsort((here[np.arange(n), widest[node]], node))]
    points = points[order]
    levels = [node_starts(n, level) for level in range(depth + 1)]
    boxes = [[f.reduceat(points, starts) for starts in levels] for f in (np.minimum, np.maximum, np.add)]
    return order, BoxTree(points, *boxes)


@dataclass
class Assignment:
    """Entry of every point in tree order, each entry's number and sum of points, and the points compared singly."""

    codes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    compared: int


def assign(tree: BoxTree, entries: np.ndarray) -> Assignment:
    """Nearest entry of every point, the first of equally near ones."""
    n, m = len(tree.points), len(entries)
    order, book = build_tree(entries, 1)
    out = Assignment(np.zeros(n, np.int64), np.zeros(m, np.int64), np.zeros((m, entries.shape[1]), np.int64), 0)
    level, shelf = 0, 0
    nodes, groups = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(nodes):
        # Pairs of a node and a group of entries, in order of the node. Boxes bound all distances between them.
        low, high = tree.low[level][nodes], tree.high[level][nodes]
        first, last = book.low[shelf][groups], book.high[shelf][groups]
        nearest = (np.maximum(np.maximum(low - last, first - high), 0) ** 2).sum(axis=1)
        farthest = (np.maximum(high - first, last - low) ** 2).sum(axis=1)
        heads = np.flatnonzero(np.diff(nodes, prepend=-1))
        sizes = np.diff(np.append(heads, len(nodes)))
        keep = nearest <= np.repeat(np.minimum.reduceat(farthest, heads), sizes)
        left = np.repeat(np.add.reduceat(keep.astype(np.int64), heads), sizes)[keep]
        nodes, groups = nodes[keep], groups[keep]
        starts, ends = node_starts(n, level), np.append(node_starts(n, level)[1:], n)
        group_starts = np.append(node_starts(m, shelf), m)
        single = group_starts[groups + 1] - group_starts[groups] == 1
        sure = single & (left == 1)
        for node, entry in zip(nodes[sure], order[group_starts[groups[sure]]], strict=True):
            out.codes[starts[node] : ends[node]] = entry
            out.counts[entry] += ends[node] - starts[node]
            out.sums[entry] += tree.sums[level][node]
        nodes, groups = nodes[~sure], groups[~sure]
        if level == tree.depth and shelf == book.depth:
            break
        if shelf < book.depth:
            nodes, groups, shelf = np.repeat(nodes, 2), (2 * groups[:, None] + [0, 1]).ravel(), shelf + 1
        if level < tree.depth:
            nodes, groups = np.concatenate([2 * nodes, 2 * nodes + 1]), np.concatenate([groups, groups])
            by_node = np.argsort(nodes, kind="stable")
            nodes, groups, level = nodes[by_node], groups[by_node], level + 1
    if len(nodes):
        # Uncertain leaves: distances of their points to the entries left.
        leaves, row = np.unique(nodes, return_inverse=True)
        open_ = np.zeros((len(leaves), m), bool)
        for i in range(int(np.diff(group_starts).max())):
            entry = group_starts[groups] + i
            fits = entry < group_starts[groups + 1]
            open_[row[fits], order[entry[fits]]] = True
        sizes = ends[leaves] - starts[leaves]
        places = np.arange(int(sizes.sum())) + np.repeat(starts[leaves] - np.cumsum(sizes) + sizes, sizes)
        point, entry = np.nonzero(np.repeat(open_, sizes, axis=0))
        distances = np.full((len(places), m), np.iinfo(np.int64).max)
        distances[point, entry] = ((tree.points[places[point]] - entries[entry]) ** 2).sum(axis=1)
        codes = distances.argmin(axis=1)
        out.codes[places] = codes
        out.counts += np.bincount(codes, minlength=m)
        np.add.at(out.sums, codes, tree.points[places])
        out.compared = len(places)
    return out


def _lists(values: np.ndarray) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(np.ascontiguousarray(values).ravel()))


def _tree_table(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """One row per block of vectors: their ids, labels and the trees over their parts, one after the other."""
    wide = -(-length // parts)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("embedding").flatten(), np.float64).reshape(-1, length)
            whole = np.floor(values * SCALE)
            if len(whole) and 4 * wide * np.abs(whole).max() ** 2 >= 2.0**62:
                raise ValueError("a squared distance between vectors does not fit a long")
            whole = np.pad(whole.astype(np.int64), ((0, 0), (0, wide * parts - length)))
            rows = max(BLOCK_VALUES // whole.shape[1], 1)
            for first in range(0, len(whole), rows):
                block = whole[first : first + rows]
                trees = [build_tree(block[:, p * wide : (p + 1) * wide]) for p in range(parts)]
                keep = lambda name: _lists(np.concatenate([np.concatenate(getattr(t, name)) for _, t in trees]))
                one = pa.array([0, len(block)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch.column(c).slice(first, len(block))) for c in ("vec_id", "label")]
                    + [_lists(np.concatenate([order for order, _ in trees]).astype(np.int32)), _lists(np.concatenate([t.points for _, t in trees]))]
                    + [keep("low"), keep("high"), keep("sums")],
                    ["vec_id", "label", "places", "points", "low", "high", "sums"],
                )

    label = vectors.schema["label"].dataType.simpleString()
    numbers = ", ".join(f"{name} array<long>" for name in ("points", "low", "high", "sums"))
    return settle(vectors.mapInArrow(build, f"vec_id array<long>, label array<{label}>, places array<int>, {numbers}"), "part-trees")


def _read_trees(row: dict[str, np.ndarray], parts: int) -> Iterator[tuple[np.ndarray, BoxTree]]:
    """The trees of one block with their points' places in it."""
    places = row["places"].reshape(parts, -1)
    n = places.shape[1]
    points = row["points"].reshape(parts, n, -1)
    nodes = {name: row[name].reshape(parts, -1, points.shape[2]) for name in ("low", "high", "sums")}
    cuts = [(1 << level) - 1 for level in range(1, (nodes["low"].shape[1] + 1).bit_length() - 1)]
    for p in range(parts):
        yield places[p], BoxTree(points[p], *(np.split(nodes[name][p], cuts) for name in ("low", "high", "sums")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, dict[str, np.ndarray]]]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch, i, {c: batch.column(c)[i].values.to_numpy() for c in ("places", "points", "low", "high", "sums") if c in batch.schema.names}


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts, rounded down."""
    parts, entries, wide = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, row in _blocks(batches):
            found = [assign(tree, codebooks[p]) for p, (_, tree) in enumerate(_read_trees(row, parts))]
            counts = np.repeat(np.concatenate([f.counts for f in found]), wide)
            sums = np.concatenate([f.sums for f in found]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(counts), pa.array(sums)], ["place", "n", "total"])

    rows = trees.select("places", "points", "low", "high", "sums").mapInArrow(add, "place long, n long, total long")
    exact = lambda column: F.sum(F.col(column).cast("decimal(38,0)")).alias(column)
    moved = codebooks.copy().ravel()
    for r in rows.groupBy("place").agg(exact("n"), exact("total")).where("n > 0").collect():
        moved[r.place] = int(r.total) // int(r.n)
    return moved.reshape(codebooks.shape)


def _coded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every vector."""
    parts = len(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, row in _blocks(batches):
            ids, labels = batch.column("vec_id")[i].values, batch.column("label")[i].values
            codes, errors = np.zeros((len(ids), parts), np.int64), np.zeros(len(ids), np.int64)
            for p, (places, tree) in enumerate(_read_trees(row, parts)):
                found = assign(tree, codebooks[p]).codes
                codes[places, p] = found
                errors[places] += ((tree.points - codebooks[p][found]) ** 2).sum(axis=1)
            text = pa.StringArray.from_buffers(len(ids), pa.py_buffer(np.arange(len(ids) + 1, dtype=np.int32) * 2 * parts), pa.py_buffer(_HEX[codes].tobytes()))
            yield pa.RecordBatch.from_arrays([ids, labels, text, pa.array(errors)], ["vec_id", "label", "code", "error"])

    label = trees.schema["label"].dataType.elementType.simpleString()
    return trees.mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def _with_label_error(coded: DataFrame) -> DataFrame:
    """Add label_error. Neither way sends all rows of a label to one task."""
    totals = settle(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= FEW_LABELS:
        totals, spread = F.broadcast(totals), F.lit(0)
    else:
        spread = F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)).cast("int")
        totals = totals.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = coded.withColumn("spread", spread)
    same = rows["label"].eqNullSafe(totals["label"])
    if "spread" in totals.columns:
        same = same & (rows["spread"] == totals["spread"])
    return rows.join(totals, same).select("vec_id", "code", "error", "label_error")


def encode_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Per vector: vec_id, code, error, label_error and codebooks_sha256.

    `embeddings` has vec_id, embedding and label; other columns are ignored. Components count in whole
    4096ths, rounded down. `code` holds two hex digits per part, `error` is the squared distance between the
    vector and what its code stands for, `label_error` the sum of errors over the rows with the same label, rows
    without a label being alike. The codebooks, one per part, start from the vectors with the smallest ids
    and are the same for every row; the digest is that of their components in order.

    Vectors that are null or hold a null or a component that is not finite get no row, nor do those whose
    length is not the most common one (of equally common ones the longest). A length that `parts` does not
    divide is filled up with zeros. Repeated rows count and are returned as often as they occur. Components so
    large that a squared distance might not fit a long are refused with an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding")).where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    common = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    kept = kept.where(F.size("embedding") == common.length)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    start = np.floor(np.array([r.embedding for r in first], np.float64) * SCALE)
    trees = _tree_table(kept, common.length, parts)
    start = np.pad(start.astype(np.int64), ((0, 0), (0, -common.length % parts)))
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(trees, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return _with_label_error(settle(_coded(trees, codebooks), "vector-codes")).withColumn("codebooks_sha256", F.lit(digest))

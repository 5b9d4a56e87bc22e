"""Near-duplicate documents: a chosen-path similarity join on sets of five-word shingles.

1. Equal shingle sets are one set from here on, however many documents have it.
2. Chosen paths. By a shared hash a set of n shingles picks about 25 of them, each with probability
   20 / (0.8 n), and follows a share of the paths of three picks. Every path is a bucket. Sets with a
   similarity of 0.8 have about 20 picks in common and meet in some 12 buckets; a passage that unlike
   texts share hardly ever fills a path. Some pairs have few picks in common and do not meet, so runs with
   picks of their own repeat this until a pair is missed with a probability below the target.
3. Sets that end in one bucket are compared by small sketches, with a margin far wider than the sketches'
   error. What they connect are groups that hold every pair of similar sets.
4. Inside a group all pairs are compared exactly, on whole sets, block by block.

Buckets and groups of any size are cut into blocks that meet pairwise; only counts and one link per set
leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.tables import numbered, settle
from reelrank.llm.textblocks import mix, split_words, text_blocks, window_hashes, word_hashes
from reelrank.llm.toxicity import _CASELESS, _IN_WORD

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Chance of meeting that the least similar pairs must have at least.
TARGET_RECALL = 0.9995
#: For each run: picks that the least similar pairs have in common on average; paths that a set follows, and their length.
PICKS = 20
PATHS = 24
DEPTH = 3
SKETCH = 48
#: Sketches of that many least hashes are off by 0.06 (one standard deviation) at a similarity of 0.8.
SKETCH_MARGIN = 0.3
BUCKET_BLOCK = 1024
#: Sets of up to this many members are compared pair by pair, larger ones by leaders.
SMALL_BUCKET = 8
BLOCK_SETS = 192
#: Buckets are compared in this many batches at least, and more for more sets.
LEAST_BATCHES, SETS_PER_BATCH = 256, 4096

SET_SCHEMA = "doc_id long, text_key long, n long, set_key long, paths array<long>, sketch binary"


@lru_cache(maxsize=128)
def _triples(picks: int) -> np.ndarray:
    return np.array(list(combinations(range(picks), DEPTH)), np.int64).reshape(-1, DEPTH)


def _followed(n: int, similarity: float) -> float:
    """Share of its paths that a set of n shingles follows."""
    return min(PATHS / max(math.comb(min(n, round(PICKS / similarity)), DEPTH), 1), 1.0)


def runs_needed(recall: float = TARGET_RECALL, similarity: float = SIMILARITY) -> int:
    """Runs until a pair of the least similarity has met with this probability.

    The hardest pairs are large sets of which one is inside the other: their common picks in a run follow a
    Poisson distribution with the mean PICKS, and all others have more or vary less.
    """
    apart, chance = 0.0, math.exp(-PICKS)
    for common in range(10 * PICKS):
        apart += chance * (1 - _followed(round(PICKS / similarity), similarity)) ** math.comb(common, DEPTH)
        chance *= PICKS / (common + 1)
    return max(math.ceil(math.log(1 - recall) / math.log(apart)), 1)


def _shingles(block) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of every text; a text of one to four words is one shingle."""
    words = split_words(block, _IN_WORD)
    hashes = word_hashes(block, words, _CASELESS)
    starts, found = window_hashes(hashes, words.bounds, SHINGLE_WORDS)
    cuts = np.searchsorted(starts, words.bounds)
    for first, last, a, b in zip(words.bounds[:-1], words.bounds[1:], cuts[:-1], cuts[1:], strict=True):
        short = 0 < last - first < SHINGLE_WORDS
        yield window_hashes(hashes[first:last], np.array([0, last - first]), int(last - first))[1] if short else np.unique(found[a:b])


def _paths(tokens: np.ndarray, similarity: float, runs: int) -> np.ndarray:
    """Buckets of the paths that the set follows in all runs. Larger sets pick and follow no shingle that a
    smaller similar one would not, so sets of different size still meet."""
    n = len(tokens)
    limit = np.uint64(min(PICKS / (similarity * n), 1.0) * (2**64 - 2048))
    follow = np.uint64(_followed(n, similarity) * (2**64 - 2048))
    found = []
    for seed in mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)):
        picked = tokens[mix(tokens ^ seed) <= limit]
        triples = _triples(len(picked))
        ends = np.full(len(triples), seed)
        for step in range(DEPTH):
            ends = mix(ends * np.uint64(3) + picked[triples[:, step]])
        found.append(ends[mix(ends) <= follow])
    return np.concatenate(found)


def _sketch(tokens: np.ndarray) -> bytes:
    """The least hashes of sorted tokens, filled up with the largest value."""
    out = np.full(SKETCH, np.iinfo(np.uint32).max, np.uint32)
    out[: len(tokens)] = tokens[:SKETCH] >> np.uint64(32)
    return out.tobytes()


def _linked(shared: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    return shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9


def _roots(links: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Smallest key that each row reaches over the links."""
    roots = keys.copy()
    while True:
        least = np.where(links, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
        least = np.minimum(least, roots)
        if (least == roots).all():
            return roots
        roots = least


def _common(tokens: list[np.ndarray], width: int = 1 << 14) -> np.ndarray:
    """Number of shared tokens for every pair of sets."""
    flat, owner = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    several = counts[column] > 1
    column, owner = (np.cumsum(counts > 1) - 1)[column[several]], owner[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(tokens), len(tokens)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(tokens), width), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        out += holds @ holds.T
    np.fill_diagonal(out, [len(t) for t in tokens])
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sketches in each row of `a` and `b`; unused places hold the largest value."""
    top = np.iinfo(np.uint32).max
    # A sketch that is not full is the whole set, so it vouches for every value.
    reach = np.minimum(a[:, -1], b[:, -1])[:, None]
    both = np.sort(np.concatenate([np.broadcast_to(a, b.shape), b], axis=1), axis=1)
    shared = ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] != top)).sum(axis=1)
    seen = ((both <= reach) & (both != top)).sum(axis=1)
    return shared / np.maximum(seen - shared, 1)


def bucket_links(paths: np.ndarray, keys: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets of each bucket which may be similar.

    In a large bucket a leader, the least key, is compared with all others, and those within the margin are
    linked to it. What is similar to one that is very near the leader is within the margin too; the others
    are compared in turn with the sets still apart. The next leader is taken from what then remains.
    """
    order = np.lexsort((keys, paths))
    paths, keys, sketches = paths[order], keys[order], sketches[order]
    cuts = np.concatenate([np.flatnonzero(np.diff(paths, prepend=paths[0] - 1)), [len(paths)]])
    sizes = np.diff(cuts)
    ends, small = np.repeat(cuts[1:], sizes), np.repeat(sizes <= SMALL_BUCKET, sizes)
    least, near = similarity - SKETCH_MARGIN, 1 - SKETCH_MARGIN / 2
    a, b = [keys[:0]], [keys[:0]]
    for step in range(1, SMALL_BUCKET):
        one = np.flatnonzero(small & (np.arange(len(paths)) + step < ends))
        for i in range(0, len(one), 1 << 15):
            part = one[i : i + (1 << 15)]
            part = part[_alike(sketches[part], sketches[part + step]) >= least]
            a.append(keys[part])
            b.append(keys[part + step])
    for first, last in zip(cuts[:-1][sizes > SMALL_BUCKET], cuts[1:][sizes > SMALL_BUCKET], strict=True):
        apart = np.arange(first, last)
        while len(apart) > 1:
            leader, apart = apart[0], apart[1:]
            ask = [leader]
            while ask and len(apart):
                alike = _alike(sketches[ask[-1]][None], sketches[apart])
                ask.pop()
                linked = alike >= least
                a.append(np.full(int(linked.sum()), keys[leader]))
                b.append(keys[apart[linked]])
                ask += apart[linked & (alike < near)].tolist()
                apart = apart[~linked]
    a, b = np.concatenate(a), np.concatenate(b)
    pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
    return pairs[:, 0], pairs[:, 1]


def in_block_pairs(members: DataFrame, group: str, key: Column, most: int = BLOCK_SETS) -> DataFrame:
    """Deal each group's members to pairs of blocks (`one` <= `two`), so that any two members meet once
    in a pair of different blocks, or in their own block's pair with itself."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where(F.col("size") > 1)
    blocks = F.ceil(F.col("size") / most).cast("int")
    dealt = members.join(sizes, group).withColumn("blocks", blocks).withColumn("block", F.pmod(key, F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("*", other)
    return met.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("size", "blocks", "other")


def _new_pairs(table: pa.Table) -> np.ndarray:
    """Pairs of rows that this pair of blocks has to settle."""
    block = table["block"].to_numpy()
    if table["one"][0].as_py() == table["two"][0].as_py():
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, text_key (a hash of the text), class_id and n_links.

    Two documents are linked if the sets of their five-word shingles (caseless words of letters and digits)
    have a Jaccard similarity of at least `similarity`. A class is all that links connect, named by its
    smallest doc_id; n_links counts the other documents linked to this one, copies included. A text of
    fewer than five words is one shingle; a text without words is a class of its own without links.
    Repeated rows are copies of each other. Other columns are ignored.
    """
    runs = runs_needed(similarity=similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = []
                for tokens in _shingles(block):
                    if len(tokens):
                        key = mix(np.array([mix(tokens).sum()], np.uint64)).view(np.int64)[0]
                        rows.append((len(tokens), key, _paths(tokens, similarity, runs).view(np.int64), _sketch(tokens)))
                    else:
                        rows.append((0, None, None, None))
                n, key, paths, sketch = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.first, len(block)) for c in ("doc_id", "text_key")), pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                     pa.array(paths, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                    ["doc_id", "text_key", "n", "set_key", "paths", "sketch"],
                )

    text_key = F.xxhash64("text").alias("text_key")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key, F.col("text").cast("string").alias("text"))
    described = settle(rows.mapInArrow(describe, SET_SCHEMA), "shingle-sets")
    filled = described.where("n > 0")
    sets = settle(filled.groupBy("set_key", "n").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("holder"), F.min("paths").alias("paths"), F.min("sketch").alias("sketch")), "sets")

    def meet(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(x.as_py() for x in table["sketch"]), np.uint32).reshape(-1, SKETCH)
        return pa.table(bucket_links(table["path"].to_numpy(), table["set_key"].to_numpy(), sketches, similarity), ["a", "b"])

    places = sets.select("set_key", F.explode("paths").alias("path"))
    shared = places.groupBy("path").agg(F.count("*").alias("k")).where("k > 1").select("path")
    dealt = in_block_pairs(places.join(shared, "path"), "path", F.col("set_key"), BUCKET_BLOCK).join(sets.select("set_key", "sketch"), "set_key")
    batches = max(LEAST_BATCHES, sets.count() // SETS_PER_BATCH)
    batch = F.pmod(F.xxhash64("path", "one", "two"), F.lit(batches)).alias("batch")
    candidates = dealt.select(batch, "path", "set_key", "sketch").groupBy("batch").applyInArrow(meet, "a long, b long")
    groups = connected_components(candidates)

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["set_key"].to_numpy(), return_index=True)[1])  # rows that are repeated whole
        keys, copies = table["set_key"].to_numpy(), table["copies"].to_numpy()
        tokens = [np.frombuffer(s.as_py(), np.uint64) for s in table["tokens"]]
        links = _linked(_common(tokens), np.array([len(t) for t in tokens]), similarity) & _new_pairs(table)
        return pa.table([keys, _roots(links, keys), links @ copies], ["a", "b", "links"])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rest = [batch.column(c).slice(block.first, len(block)) for c in ("root", "set_key", "copies")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array([t.tobytes() for t in _shingles(block)], pa.binary())], ["root", "set_key", "copies", "tokens"])

    chosen = sets.join(groups, sets.set_key == groups.node).select("set_key", "copies", "root", "holder")
    held = rows.doc_id.eqNullSafe(F.col("holder.doc_id")) & (rows.text_key == F.col("holder.text_key"))
    whole = rows.join(chosen, held).select("root", "set_key", "copies", "text")
    whole = whole.mapInArrow(tokenise, "root long, set_key long, copies long, tokens binary")
    linked = settle(in_block_pairs(whole, "root", F.col("set_key")).groupBy("root", "one", "two").applyInArrow(compare, "a long, b long, links long"), "links")
    roots = connected_components(linked.where("a != b"))

    links = linked.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    joined = sets.select("set_key", "copies", "first_id").join(links, "set_key", "left").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = joined.withColumn("root", F.coalesce("root", "set_key"))
    classes = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    answer = named.join(classes, "root").select("set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.select("doc_id", "text_key", "set_key").join(answer, "set_key", "left").select(
        "doc_id", "text_key", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with one of each class of near duplicates: the one with the smallest id.

    Of repeated rows one stays. Documents without an id stay if no document with one is like them.
    """
    first = near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    rows = settle(first.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows")), "kept")
    names = rows.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"), "rows")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key"))
    named = numbered(documents, "doc_id", "text")
    kept = named.join(names.where("rows = 1"), same, "left_semi")
    if rows.where("rows > 1").isEmpty():
        return kept.toDF(*documents.columns)
    return kept.union(named.join(names.where("rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])).toDF(*documents.columns)

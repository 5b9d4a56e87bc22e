"""Exact top-k inner-product search over vector-approximation files.

Every component x counts as the integer floor(64 x). A block of candidates keeps, beside its exact
vectors, a coarse grid cell per component. One pass over the cells bounds each candidate's score for a
query from both sides; exact vectors are then read in order of their upper bound until no unread one can
reach the k-th best score. Nothing is approximate in the result.

Queries and candidates meet block by block, so a task holds two blocks of fixed size whatever the table
sizes are, and only each block's best k candidates of a query travel on to the final ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
CELLS = 32
CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 4096
#: Scores beyond this do not fit a long.
LARGEST_SCORE = (1 << 63) - 1

HIT_SCHEMA = "query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and its vector of floor(64 x), for rows whose components are all there and finite."""
    # Doubles from 2**52 on are whole, and floor() would cut those that do not fit a long.
    whole = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)
    vector = F.transform("embedding", lambda x: whole(x.cast("double") * SCALE))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    ids = ids.to_numpy()
    order = np.argsort(ids, kind="stable")
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids[order], flat.reshape(len(ids), -1)[order]


def _large_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact scores of vectors with components of any size; one that does not fit a long is cut to its range."""
    query = [int(x) for x in query]
    scores = (sum(int(x) * y for x, y in zip(vector, query, strict=True)) for vector in vectors)
    return np.array([max(-LARGEST_SCORE, min(score, LARGEST_SCORE)) for score in scores], np.int64)


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The same, in longs where they suffice: there, a component too large for a long meets only a zero."""
    large = np.abs(vectors) @ np.abs(query) >= 2.0**62
    scores = np.zeros(len(vectors), np.int64)
    scores[~large] = np.where(query == 0, 0, vectors[~large]).astype(np.int64) @ np.where(np.abs(query) < 2.0**62, query, 0).astype(np.int64)
    scores[large] = _large_scores(vectors[large], query)
    return scores


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, cells: int = CELLS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of the block (ascending `ids`), ties to the smaller id."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.floor((high - low) / cells) + 1
    corner = low + np.floor((vectors - low) / width) * width
    # score(q, v) lies between q.corner + sum of the negative q * (width - 1) and the same with the positive.
    near = queries @ corner.T
    spread = np.abs(queries) @ (width - 1)
    above = np.maximum(queries, 0) @ (width - 1)
    reach = np.abs(queries) @ np.abs(vectors).max(axis=0)
    if not np.isfinite(reach).all():
        raise OverflowError("embedding components are too large to be compared")
    rounding = np.ceil(reach * (vectors.shape[1] + 16) * 2.0**-52)
    ordinary = max(reach.max(), np.abs(vectors).max(), np.abs(queries).max()) < 2.0**62
    exact, whole = (vectors.astype(np.int64), queries.astype(np.int64)) if ordinary else (vectors, queries)
    want = min(k + 1, len(ids))  # one more, as the query itself may be among them
    floor = np.partition(near, len(ids) - want, axis=1)[:, len(ids) - want] - spread - 2 * rounding
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, query_id in enumerate(query_ids):
        open_ = np.flatnonzero(near[i] >= floor[i])
        open_ = open_[ids[open_] != query_id]
        open_ = open_[np.argsort(-near[i, open_], kind="stable")]
        read, scores, step = 0, np.zeros(0, np.int64), 4 * k
        while read < len(open_):
            part = exact[open_[read : read + step]]
            scores = np.concatenate([scores, part @ whole[i] if ordinary else _scores(part, whole[i])])
            read += step
            if read < len(open_) and len(scores) >= k:
                certain = np.partition(scores, len(scores) - k)[len(scores) - k]
                if near[i, open_[read]] + above[i] + rounding[i] < certain:
                    break
            step *= 2
        seen = open_[: len(scores)]
        top = np.lexsort((ids[seen], -scores))[:k]
        found.append((np.full(len(top), query_id), ids[seen[top]], scores[top]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def exact_top_k(
    embeddings: DataFrame,
    query_ids: DataFrame,
    k: int = 20,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The k best-scored other vectors for every `vec_id` of `query_ids`: query_id, rank, vec_id, score.

    Vectors that are null, empty, or hold a null or non-finite component take no part. A repeated vec_id
    counts once, with its least vector. Only vectors of equal length are compared. The job fails if
    one of the best scores does not fit a long. Ties go to the smaller vec_id; other columns are ignored.
    """
    vectors = integer_vectors(embeddings)
    asked = vectors.join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi")
    n_blocks = max(1, -(-embeddings.count() // candidates_per_block))
    n_query_blocks = max(1, -(-query_ids.count() // queries_per_block))
    key = ["length", "block", "query_block"]
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    blocks = vectors.select("vec_id", "vector", length, block.alias("block"), every(n_query_blocks).alias("query_block"))
    query_blocks = asked.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), length, every(n_blocks).alias("block"), query_block.alias("query_block")
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(queries) or not len(candidates):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        found = best_in_block(*_matrix(queries["query_id"], queries["query"]), *_matrix(candidates["vec_id"], candidates["vector"]), k)
        return pa.table([pa.array(x, pa.int64()) for x in found], names)

    hits = query_blocks.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInArrow(search, HIT_SCHEMA)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    too_large = F.raise_error(F.lit("a score does not fit a long")).cast("long")
    score = F.when(F.abs("score") < LARGEST_SCORE, F.col("score")).otherwise(too_large).alias("score")
    return best.select("query_id", "rank", "vec_id", score)

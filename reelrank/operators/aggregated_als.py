"""Explicit ALS whose per-id sums are partial aggregations, for ratings with hot movies or users.

Spark's blocked ALS keeps every rating of an id inside that id's block, so a
movie holding a third of all rows is accumulated and solved by one task each
iteration. Here the rows of such a movie or user are shared by several blocks
(see :mod:`reelrank.operators.rating_blocks`): each adds up ``f f'`` and
``rating * f`` over its share, and the sums give the normal equations
``(F'F + reg * n * I) x = F'r``, rank x rank however many rows the id has.

Users are solved last in each iteration, as in Spark's ALS, and
regularisation is scaled by each id's row count. The starting user factors
come from a hash of the seed, id and coordinate, so a rerun or a recomputed
partition gives the same model.

:func:`solve_side` is a single step on tables, for ids that join a fitted model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import rating_blocks
from reelrank.operators.als import DEFAULT_MAX_ITER, DEFAULT_RANK, DEFAULT_REG, DEFAULT_SEED
from reelrank.operators.rating_blocks import FewRows, System

# Hash draws are taken modulo 2^20 and scaled into [0, 1).
_DRAW_RANGE = 1 << 20


@dataclass(frozen=True)
class FactorModel:
    """Fitted factor tables ``id, features`` (features: ARRAY<FLOAT> of length ``rank``)."""

    userFactors: DataFrame
    itemFactors: DataFrame
    rank: int


def initial_factors(ids: DataFrame, rank: int, seed: int) -> DataFrame:
    """``id, features``: a unit vector of positive hash draws per distinct id."""
    draws = [
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(j)), F.lit(_DRAW_RANGE)) + F.lit(1)).cast("double")
        for j in range(rank)
    ]
    raw = ids.select(F.col("id").cast("bigint").alias("id")).distinct().select("id", F.array(*draws).alias("_v"))
    norm = F.sqrt(F.aggregate(F.col("_v"), F.lit(0.0), lambda acc, x: acc + x * x))
    # The norm is an argument of its own: inside the function it would be taken anew for every coordinate.
    return raw.select("id", F.zip_with("_v", F.array_repeat(norm, rank), lambda x, n: (x / n).cast("float")).alias("features"))


# Ids whose sums a task holds before it passes them on: some 50 MB at rank 10.
_HELD_IDS = 100_000


def _merged(ids: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of sums per id, in order of the ids."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)) if len(ids) else np.zeros(0, int)
    return ids[starts], np.add.reduceat(sums[order], starts) if len(ids) else sums


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge parts until their ids are too many to hold; the last ones come at the end."""
    ids, sums = np.zeros(0, np.int64), np.zeros((0, width))
    for more, values in parts:
        ids, sums = _merged(np.concatenate([ids, more]), np.concatenate([sums, values]))
        if len(ids) > _HELD_IDS:
            yield ids, sums
            ids, sums = ids[:0], sums[:0]
    yield ids, sums


def _adder(key: str, rank: int):
    """Per id and task: the upper triangle of ``f f'``, row by row, then ``rating * f``, then the number of rows."""
    rows_i, cols_i = np.triu_indices(rank)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        f = batch.column("features").flatten().to_numpy().astype(np.float64).reshape(-1, rank)
        rating = batch.column("rating").to_numpy()[:, None]
        return _merged(batch.column(key).to_numpy(), np.concatenate([f[:, rows_i] * f[:, cols_i], f * rating, np.ones_like(rating)], axis=1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _gathered(map(read, batches), len(rows_i) + rank + 1):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([row.tobytes() for row in sums], pa.binary())], [key, "sums"])

    return add


def ridge(reg: float) -> System:
    """Least squares with a penalty that grows with an id's number of rows."""

    def system(gram: np.ndarray, toward: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gram + (reg * count)[:, None, None] * np.eye(gram.shape[1]), toward

    return system


def ridge_of_few(reg: float) -> FewRows:
    """The factors of :func:`ridge` for ids with fewer rows than factors: as many equations as rows give the same."""

    def solve(f: np.ndarray, rating: np.ndarray) -> np.ndarray:
        n = f.shape[1]
        weights = np.linalg.solve(f @ f.transpose(0, 2, 1) + reg * n * np.eye(n), rating[:, :, None])
        return (f.transpose(0, 2, 1) @ weights)[:, :, 0]

    return solve


def unpacked(sums: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of sums as ``f f'`` in full, ``rating * f`` and the number of rows."""
    rows_i, cols_i = np.triu_indices(rank)
    gram = np.zeros((len(sums), rank, rank))
    gram[:, rows_i, cols_i] = gram[:, cols_i, rows_i] = sums[:, : len(rows_i)]
    return gram, sums[:, len(rows_i) : -1], sums[:, -1]


def _solver(key: str, rank: int, system: System):
    width = len(np.triu_indices(rank)[0]) + rank + 1

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(key).to_numpy(), np.frombuffer(b"".join(batch.column("sums").to_pylist())).reshape(-1, width)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All sums of an id are in this task, so they are merged to the end.
        ids, sums = np.zeros(0, np.int64), np.zeros((0, width))
        for more, values in map(read, batches):
            ids, sums = _merged(np.concatenate([ids, more]), np.concatenate([sums, values]))
        for first in range(0, len(ids), 10_000):
            matrices, right = system(*unpacked(sums[first : first + 10_000], rank))
            x = np.linalg.solve(matrices, right[:, :, None])[:, :, 0].astype(np.float32)
            features = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * rank), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(ids[first : first + 10_000]), features], ["id", "features"])

    return solve


def row_sums(rows: DataFrame, key: str, rank: int) -> DataFrame:
    """Partial sums ``key, sums`` of rows with ``rating`` and the other side's ``features``, one per task and id."""
    rows = rows.select(F.col(key).cast("bigint").alias(key), F.col("rating").cast("double").alias("rating"), "features")
    return rows.mapInArrow(_adder(key, rank), f"{key} BIGINT, sums BINARY")


def solve_sums(partial: DataFrame, key: str, rank: int, system: System) -> DataFrame:
    """Factors ``id, features`` from the partial sums of every id."""
    return partial.repartition(key).mapInArrow(_solver(key, rank, system), "id BIGINT, features ARRAY<FLOAT>")


def solve_side(
    ratings: DataFrame,
    fixed: DataFrame,
    key: str,
    other: str,
    rank: int,
    reg: float,
    broadcast_fixed: bool = False,
    salts: int = 0,
) -> DataFrame:
    """New factors ``id, features`` for every ``key`` id from the ``other`` side's fixed factors.

    Rows whose ``other`` id has no factors add nothing; an id left with no
    rows gets no factors. With ``broadcast_fixed`` (only for a table whose
    size the caller has bounded) the rating rows are joined where they lie
    and only the per-id partial sums are shuffled. With ``salts`` the rating
    rows carry ``_salt`` in 0..salts-1 and are already placed by
    ``(other, _salt)``; each fixed row is repeated once per salt and the join
    runs on both columns, so only the fixed side moves.
    """
    side = fixed.select(F.col("id").alias(other), "features")
    on = [other]
    if salts:
        side = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        on = [other, "_salt"]
    joined = ratings.join(F.broadcast(side) if broadcast_fixed else side, on, "inner")
    return solve_sums(row_sums(joined, key, rank), key, rank, ridge(reg))


def fit(
    train: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    rows_per_block: int = rating_blocks.ROWS_PER_BLOCK,
    rows_per_share: int = rating_blocks.ROWS_PER_SHARE,
) -> FactorModel:
    """Fit explicit ALS on ``user_id, movie_id, rating`` rows (copies count as separate ratings).

    The rows are packed once into blocks of about ``rows_per_block``, by user and
    by movie, and only factors travel between the steps. A user or movie with
    more than ``rows_per_share`` rows is summed up by several blocks. The factor
    tables are checkpointed; what the steps wrote before is deleted.
    """
    layout = rating_blocks.lay_out(train, rows_per_block, rows_per_share)
    try:
        return fit_layout(layout, rank, max_iter, reg, seed)
    finally:
        rating_blocks.drop(layout)


def fit_layout(
    layout: rating_blocks.Layout, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER, reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED
) -> FactorModel:
    """Fit on rows that are packed already, as several fits may share them."""
    users = rating_blocks.begin(layout, 0, lambda ids: initial_factors(ids, rank, seed), rank)
    movies = None
    for _ in range(max(1, max_iter)):
        for_movies, _ = rating_blocks.step(layout, users, ridge(reg), few=ridge_of_few(reg))
        if movies:
            rating_blocks.drop(movies)
        movies = for_movies
        if max_iter:
            for_users, _ = rating_blocks.step(layout, movies, ridge(reg), few=ridge_of_few(reg))
            rating_blocks.drop(users)
            users = for_users
    tables = [rating_blocks.factor_rows(layout, side).checkpoint() for side in (users, movies)]
    rating_blocks.drop(users, movies)
    return FactorModel(*tables, rank=rank)

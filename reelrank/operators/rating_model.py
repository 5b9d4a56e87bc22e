"""Fit the factor model in the way that suits the size and shape of the ratings."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import aggregated_als, als, rating_blocks
from reelrank.operators.als import DEFAULT_MAX_ITER, DEFAULT_RANK, DEFAULT_REG, DEFAULT_SEED

#: Rating rows that one task may solve in an iteration: about a second's work at rank 10.
ROWS_PER_BLOCK = 5_000_000


def busiest(train: DataFrame) -> tuple[int, int]:
    """The number of rating rows, and the most that any one user or movie has."""
    sides = F.array(*(F.struct(F.lit(n).alias("side"), F.col(c).cast("bigint").alias("id")) for n, c in enumerate(("user_id", "movie_id"))))
    counts = train.select(F.explode(sides).alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    total, most = counts.agg(F.sum("n"), F.max("n")).first()
    return (total or 0) // 2, most or 0


def fit(
    train: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER, reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> ALSModel | aggregated_als.FactorModel:
    """Fit ``user_id, movie_id, rating`` rows; both kinds of model have ``userFactors``, ``itemFactors`` and ``rank``.

    Spark's ALS solves each user and movie in one task, in blocks whose number
    follows the number of rows. Where a single user or movie has more rows than a
    block should, the fit that adds partial sums is taken instead, as its
    tasks share such an id. The choice depends on the rows alone, so the same
    ratings give the same model on any cluster.
    """
    with fitting(train, rows_per_block) as fit_rows:
        return fit_rows(rank=rank, max_iter=max_iter, reg=reg, seed=seed)


@contextmanager
def fitting(train: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> Iterator[Callable[..., ALSModel | aggregated_als.FactorModel]]:
    """``fit`` for several models of the same rows: these are counted, and packed where needed, only once."""
    n_rows, most = busiest(train)
    if most <= rows_per_block:
        blocks = max(als.BLOCKS, -(-n_rows // rows_per_block))

        def plain(rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER, reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED) -> ALSModel:
            return als.fit_als(train, rank, max_iter, reg, seed, blocks, blocks)

        yield plain
        return
    layout = rating_blocks.lay_out(train)
    try:
        yield partial(aggregated_als.fit_layout, layout)
    finally:
        rating_blocks.drop(layout)

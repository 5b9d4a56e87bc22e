"""Explicit-feedback alternating least squares (``pyspark.ml``) and batch recommendation.

The model is fitted by Spark's blocked ALS. Each id's regularisation is scaled
by its number of ratings and the factors are unconstrained. Ids must fit in
32 bits, which the rating tables guarantee.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import dot
from reelrank.operators.factors import score_pairs
from reelrank.operators.ranking import top_k

DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 10
DEFAULT_REG = 0.01
DEFAULT_SEED = 42
# ALS draws its starting factors block by block, so the block count is part of
# the model: a fixed one gives the same model on any number of cores.
BLOCKS = 16
# Every block of users gets a copy of the movies' factors, and every block of movies gives
# each user's best, so large blocks keep both few. Tasks hold SCORES_AT_ONCE scores at most.
USERS_PER_BLOCK = 20_000
MOVIES_PER_BLOCK = 200_000
# Scores that a task holds at once: 16 MB.
SCORES_AT_ONCE = 1 << 21


def fit_als(
    train: DataFrame,
    rank: int = DEFAULT_RANK,
    max_iter: int = DEFAULT_MAX_ITER,
    reg: float = DEFAULT_REG,
    seed: int = DEFAULT_SEED,
    num_user_blocks: int = BLOCKS,
    num_item_blocks: int = BLOCKS,
    checkpoint_interval: int = 1,
) -> ALSModel:
    """Fit ALS on ``user_id, movie_id, rating`` rows (copies count as separate ratings).

    The block counts bound how many tasks solve at once; raise them for a large
    cluster, and keep them for models that must come out alike. Ids beyond 32
    bits are refused by ALS. ALS cuts its own lineage every
    ``checkpoint_interval`` iterations into the session's checkpoint folder, so
    a lost executor does not replay the fit. Only then does it delete the factors
    that it has shuffled since, which take more room than the ratings in a few iterations.
    """
    rows = train.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        numUserBlocks=num_user_blocks,
        numItemBlocks=num_item_blocks,
        checkpointInterval=checkpoint_interval,
    )
    return als.fit(rows)


@contextmanager
def fits_released(spark: SparkSession) -> Iterator[None]:
    """Release what is cached inside the block and still held at its end.

    A fitted model keeps its factors cached and has no call to let them go.
    Settle every result inside the block; tables cached before it stay, once
    an action has filled them.
    """
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    try:
        yield
    finally:
        for key, rdd in dict(cached()).items():
            if key not in before:
                rdd.unpersist(False)


def releases_fits(job: Callable) -> Callable:
    """For a job on ``spark`` whose result is settled: release its fitted models when it ends."""

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with fits_released(spark):
            return job(spark, *args, **kwargs)

    return run


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def movie_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")


def predict_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score ``user_id, movie_id`` pairs (copies kept) by the model's factors.

    Pairs with an unknown user or movie give no row; predictions are not clipped.
    """
    return score_pairs(pairs, user_factors(model), movie_factors(model), model.rank)


def recommend_one(model: ALSModel, user_id: int, candidates: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Exact top-k unseen candidates for one user: every candidate is scored.

    The user's factor vector is one row of ``rank`` numbers; it is fetched once
    and applied to the candidate movies' factors as literals.
    """
    row = model.userFactors.where(F.col("id") == F.lit(user_id)).select("features").first()
    spark = candidates.sparkSession
    if row is None:
        return spark.createDataFrame([], "user_id BIGINT, movie_id BIGINT, prediction DOUBLE, position INT")
    vector = F.array(*[F.lit(float(x)) for x in row["features"]])
    items = movie_factors(model).select(F.col("id").alias("movie_id"), "features")
    mine = seen.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
    scored = (
        candidates.select("movie_id")
        .join(items, "movie_id", "inner")
        .join(mine, "movie_id", "left_anti")
        .select(F.lit(user_id).cast("bigint").alias("user_id"), "movie_id", dot(F.col("features"), vector, model.rank).alias("prediction"))
    )
    top = scored.orderBy(F.desc("prediction"), F.asc("movie_id")).limit(k)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("prediction"), F.asc("movie_id"))).cast("int")
    )


def best_of_block(users: np.ndarray, movies: np.ndarray, seen: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per user: columns and scores of the k best unseen movies, ties to the earlier column."""
    scores = users @ movies.T
    scores[seen] = -np.inf
    out = []
    for row in scores:
        least = np.partition(row, len(row) - k)[len(row) - k] if k < len(row) else -np.inf
        open_ = np.flatnonzero((row >= least) & (row > -np.inf))
        best = open_[np.argsort(-row[open_], kind="stable")][:k]
        out.append((best, row[best]))
    return out


def recommend_many(model: ALSModel, users: DataFrame, candidates: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Top-k unseen candidates for many users, ties by ``movie_id`` ascending.

    Users and candidate movies are dealt to blocks of bounded size, and every
    block of users meets every block of movies once: the scores are one matrix
    product, seen movies are struck out, and each user's k best of the block
    travel on to the final ranking. Only candidates are scored. ``model`` needs
    ``userFactors`` and ``itemFactors`` tables of ``id, features``. Users
    without factors get no rows.
    """
    wanted = users.select("user_id").distinct().join(user_factors(model).withColumnRenamed("id", "user_id"), "user_id")
    offered = candidates.select("movie_id").distinct().join(movie_factors(model).withColumnRenamed("id", "movie_id"), "movie_id")
    user_blocks = max(1, -(-wanted.count() // USERS_PER_BLOCK))
    movie_blocks = max(1, -(-offered.count() // MOVIES_PER_BLOCK))
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    struck = (
        seen.select("user_id", "movie_id", block("movie_id", movie_blocks).alias("movie_block"))
        .join(offered.select("movie_id"), "movie_id", "left_semi")
        .groupBy("user_id", "movie_block")
        .agg(F.collect_set("movie_id").alias("seen"))
    )
    left = wanted.select("user_id", F.col("features").alias("taste"), block("user_id", user_blocks).alias("user_block"), every(movie_blocks).alias("movie_block"))
    left = left.join(struck, ["user_id", "movie_block"], "left")
    right = offered.select("movie_id", "features", every(user_blocks).alias("user_block"), block("movie_id", movie_blocks).alias("movie_block"))

    def score(people: pa.Table, movies: pa.Table) -> pa.Table:
        names = ["user_id", "movie_id", "prediction"]
        if not len(people) or not len(movies):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        movies = movies.sort_by("movie_id")
        ids = movies["movie_id"].to_numpy()
        matrix = lambda column: np.array(column.combine_chunks().flatten(), np.float64).reshape(len(column), -1)
        gone = people["seen"].combine_chunks()
        lengths = gone.value_lengths().fill_null(0).to_numpy()
        row, column = np.repeat(np.arange(len(people)), lengths), np.searchsorted(ids, gone.flatten().to_numpy())
        tastes, offers, best = matrix(people["taste"]), matrix(movies["features"]), []
        step = max(1, SCORES_AT_ONCE // len(ids))
        for first in range(0, len(people), step):
            mask = np.zeros((len(tastes[first : first + step]), len(ids)), bool)
            here = slice(*np.searchsorted(row, [first, first + step]))
            mask[row[here] - first, column[here]] = True
            best += best_of_block(tastes[first : first + step], offers, mask, k)
        sizes = [len(columns) for columns, _ in best]
        columns, scores = (np.concatenate(x) for x in zip(*best, strict=True))
        return pa.table([np.repeat(people["user_id"].to_numpy(), sizes), ids[columns], scores], names)

    key = ["user_block", "movie_block"]
    hits = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(score, "user_id long, movie_id long, prediction double")
    return top_k(hits, k)

"""Approximate statistics that cost one aggregation pass with small per-task sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.support import rating_rows, support_counts

SUPPORT_PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Relative standard deviation of the HyperLogLog sketch behind distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the rows.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per movie, the estimated number of distinct raters (HyperLogLog).

    A sketch grows with its movie's raters up to a few kilobytes. Most movies
    have few, so many movies take little memory in a task.
    """
    bits = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg("user_id", F.lit(bits))
    return rating_rows(ratings).groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).alias("approx_users"))


def approx_support_quantiles(ratings: DataFrame, probabilities=SUPPORT_PROBABILITIES, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of per-movie support, one row per probability."""
    support = support_counts(ratings)
    probs = [float(p) for p in probabilities]
    q = support.agg(F.percentile_approx(F.col("n_ratings").cast("double"), probs, accuracy).alias("_q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("support"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.support").cast("double").alias("support"))


def approx_median_rating(kept: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per kept movie, an approximate median rating (one of its values) and the exact row count."""
    return kept.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def approx_top_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most rated movies with their row counts, from one aggregation pass.

    Each task pre-counts its rows per movie before the shuffle, so the shuffle
    carries at most one row per movie and task, however skewed the movies are;
    the top k is an ordered limit over the per-movie counts. The counts are
    exact, which is within any error bound asked of an estimate.
    """
    counts = rating_rows(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_ratings"))
    top = counts.orderBy(F.desc("est_ratings"), F.asc("movie_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("est_ratings"), F.asc("movie_id"))).cast("int").alias("position"),
        "movie_id",
        "est_ratings",
    )

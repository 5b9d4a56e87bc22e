"""The per-movie mean baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_means(rows: DataFrame) -> DataFrame:
    """``movie_id, mean_rating, n_ratings``: every copy weighs once.

    ``avg`` aggregates partially before the shuffle, so a movie holding a large
    share of the rows costs one partial sum per task.
    """
    return rows.groupBy("movie_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def baseline_predictions(test: DataFrame, means: DataFrame) -> DataFrame:
    """Score each test row with its movie's mean; rows of movies without a mean drop out."""
    return test.select("user_id", "movie_id", "rating").join(
        means.select("movie_id", F.col("mean_rating").alias("prediction")), "movie_id", "inner"
    ).select("user_id", "movie_id", "rating", "prediction")


def user_offsets(train: DataFrame, means: DataFrame, damping: float = 10.0) -> DataFrame:
    """``user_id, offset``: how far each user rates above or below the movies' means.

    The offset is the sum of ``rating - mean_rating`` over the user's training
    rows divided by their row count plus ``damping``, so a user with few rows is
    pulled towards zero. ``means`` is joined on ``movie_id`` (one row per movie,
    broadcast or sort-merged as adaptive execution sees fit) and the sums
    aggregate partially per user before the shuffle.
    """
    return (
        train.select("user_id", "movie_id", "rating")
        .join(means.select("movie_id", "mean_rating"), "movie_id", "inner")
        .groupBy("user_id")
        .agg(F.sum(F.col("rating") - F.col("mean_rating")).alias("_dev"), F.count(F.lit(1)).alias("_n"))
        .select("user_id", (F.col("_dev") / (F.col("_n") + F.lit(float(damping)))).alias("offset"))
    )


def bias_predictions(test: DataFrame, means: DataFrame, offsets: DataFrame) -> DataFrame:
    """Each test row scored as its movie's mean plus its user's offset.

    A user without training rows has offset 0; a movie without a mean leaves
    the row unscored (``prediction`` NULL), as the per-movie baseline does.
    """
    return (
        test.select("user_id", "movie_id", "rating")
        .join(means.select("movie_id", "mean_rating"), "movie_id", "left")
        .join(offsets.select("user_id", "offset"), "user_id", "left")
        .select(
            "user_id",
            "movie_id",
            "rating",
            (F.col("mean_rating") + F.coalesce(F.col("offset"), F.lit(0.0))).alias("prediction"),
        )
    )

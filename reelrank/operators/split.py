"""The reproducible hold-out split and what it leaves each side with.

A row is held out when the first 8 hex digits of the MD5 of
``'SEED:USER_ID:MOVIE_ID'`` reach the cutoff for the test fraction. The split
depends on the pair alone, so every copy of a pair falls on one side and the
result does not change with partitioning, unlike a per-row random split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import fold_of, is_test


def split_ratings(kept: DataFrame, seed: int = 42, test_fraction: float = 0.1) -> DataFrame:
    """Add ``is_test`` to each kept row."""
    return kept.withColumn("is_test", is_test(F.col("user_id"), F.col("movie_id"), seed, test_fraction))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_test")).drop("is_test")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).drop("is_test")


def assign_folds(kept: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..n_folds-1) from the pair hash, so copies of a pair share a fold."""
    return kept.withColumn("fold", fold_of(F.col("user_id"), F.col("movie_id"), n_folds, seed))


def split_summary(split: DataFrame) -> DataFrame:
    """Per side: rows, distinct users, movies and pairs, and mean rating."""
    return (
        split.groupBy(F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("side"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_distinct("user_id", "movie_id").alias("n_pairs"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def cold_start_rows(split: DataFrame) -> DataFrame:
    """Test rows a factor model cannot score, by reason 'user', 'movie' or 'both'.

    The known users and movies are distinct id lists of the training side, one
    row per id, so the lookups never multiply test rows.
    """
    train = train_rows(split)
    known_users = train.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_movies = train.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    test = test_rows(split).select("user_id", "movie_id")
    looked_up = test.join(known_users, "user_id", "left").join(known_movies, "movie_id", "left")
    user_new = F.col("_user_known").isNull()
    movie_new = F.col("_movie_known").isNull()
    reason = (
        F.when(user_new & movie_new, F.lit("both"))
        .when(user_new, F.lit("user"))
        .when(movie_new, F.lit("movie"))
    )
    return (
        looked_up.select(reason.alias("reason"), "user_id", "movie_id")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )

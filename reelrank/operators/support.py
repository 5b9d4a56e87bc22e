"""Movie support and the rarity filter.

Support counts rating rows, not users: every copy and every re-rate counts,
and rows with a NULL rating do not. Movies with fewer than ``min_ratings``
rows are rare and are dropped before modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import shared_root

DEFAULT_MIN_RATINGS = 50
# Two million ids take some 50 MB in every executor.
BROADCAST_MOVIES = 2_000_000
MOVIE_PARTS = 32


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a rating: copies and off-scale values are kept."""
    return ratings.where(F.col("rating").isNotNull())


def support_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings`` over rating rows; partial counts combine map-side."""
    return rating_rows(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_support(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, n_users`` for every movie with a rating row."""
    return (
        rating_rows(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
    )


def rare_movies(ratings: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Movies with at least one and fewer than ``min_ratings`` rating rows."""
    return support_counts(ratings).where(F.col("n_ratings") < F.lit(min_ratings))


def kept_movies(ratings: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    return support_counts(ratings).where(F.col("n_ratings") >= F.lit(min_ratings))


def drop_rare_movies(ratings: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """The kept rows ``movie_id, user_id, rating``: rating rows of movies with enough support.

    The kept movie ids are found first and checkpointed. Up to
    ``BROADCAST_MOVIES`` of them are broadcast, so no rating row moves. Beyond
    that, every movie is split into ``MOVIE_PARTS`` parts by user, so a movie
    with a large share of the ratings is not one task's work.
    """
    shared_root(ratings.sparkSession)
    keep = kept_movies(ratings, min_ratings).select("movie_id").checkpoint()
    rows = rating_rows(ratings).select("movie_id", "user_id", "rating")
    if keep.count() <= BROADCAST_MOVIES:
        return rows.join(F.broadcast(keep), "movie_id", "left_semi")
    parts = keep.select("movie_id", F.explode(F.sequence(F.lit(0), F.lit(MOVIE_PARTS - 1))).alias("_part"))
    split = rows.withColumn("_part", F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_PARTS)).cast("int"))
    return split.join(parts, ["movie_id", "_part"], "left_semi").select("movie_id", "user_id", "rating")


def with_movie_columns(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the columns of ``movies``, one row per ``movie_id``, to the rating rows of these movies; others are dropped.

    ``movies`` is checkpointed and counted, and joined like the kept movies above.
    """
    shared_root(rows.sparkSession)
    movies = movies.checkpoint()
    if movies.count() <= BROADCAST_MOVIES:
        return rows.join(F.broadcast(movies), "movie_id")
    parts = movies.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(MOVIE_PARTS - 1))))
    split = rows.withColumn("_part", F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_PARTS)).cast("int"))
    return split.join(parts, ["movie_id", "_part"]).drop("_part")


def user_support(kept: DataFrame) -> DataFrame:
    """Per user among kept rows: rows, distinct movies and mean rating."""
    return kept.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )


def support_threshold_curve(ratings: DataFrame, thresholds=(1, 5, 10, 25, 50, 100, 200)) -> DataFrame:
    """How many movies and rating rows survive the rarity filter at each threshold.

    The support table has one row per movie; each movie is expanded once per
    threshold it passes, so the cost is movies times thresholds, never rows.
    """
    support = support_counts(ratings)
    # Level 0 is passed by every rated movie; its row count is the table total.
    levels = F.array(F.lit(0), *[F.lit(int(t)) for t in thresholds])
    passed = support.select(
        "n_ratings", F.explode(F.filter(levels, lambda t: F.col("n_ratings") >= t)).alias("threshold")
    )
    per_level = passed.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("n_ratings").alias("n_rows")
    )
    all_levels = support.sparkSession.createDataFrame([(0,)] + [(int(t),) for t in thresholds], "threshold INT")
    # The window runs over one row per threshold, a fixed handful.
    everything = Window.partitionBy()
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return (
        all_levels.join(per_level, "threshold", "left")
        .select(
            "threshold",
            F.coalesce(F.col("n_movies"), F.lit(0)).cast("bigint").alias("n_movies"),
            n_rows.alias("n_rows"),
            F.max(F.when(F.col("threshold") == 0, n_rows)).over(everything).alias("_total"),
        )
        .where(F.col("threshold") > 0)
        .select(
            "threshold", "n_movies", "n_rows",
            F.try_divide(F.col("n_rows").cast("double"), F.col("_total")).alias("share_rows"),
        )
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per movie and distinct rating value, over all rating rows."""
    return rating_rows(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))

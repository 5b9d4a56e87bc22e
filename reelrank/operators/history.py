"""How the current rating of each user and movie changed as rows were loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.support import rating_rows


def rating_history(ratings: DataFrame) -> DataFrame:
    """Every rating with the period in which it was the current one: ``user_id, movie_id, rating, rated_at, valid_from, valid_to``.

    The current rating is the one given last (``rated_at``, NULL oldest), then
    loaded last, then the higher one. Rows loaded at the same moment take effect
    together, so they are first reduced to their best, map-side: copies and bulk
    loads of one pair never travel. What remains of a pair is read in order of
    loading with a running maximum; only moments at which the current rating or
    its ``rated_at`` changed begin a period. ``valid_to`` is NULL while it holds.
    Rows without ``loaded_at`` were never loaded and give no period.
    """
    loads = (
        rating_rows(ratings)
        .where(F.col("loaded_at").isNotNull())
        .groupBy("user_id", "movie_id", "loaded_at")
        .agg(F.max(F.struct("rated_at", "rating")).alias("_best"))
    )
    pair = Window.partitionBy("user_id", "movie_id").orderBy("loaded_at")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = loads.select(
        "user_id", "movie_id", "loaded_at",
        F.max(F.struct("_best.rated_at", "loaded_at", "_best.rating")).over(so_far).alias("_current"),
    ).select("user_id", "movie_id", "loaded_at", F.struct("_current.rating", "_current.rated_at").alias("_current"))
    begins = current.withColumn("_before", F.lag("_current").over(pair)).where(~F.col("_current").eqNullSafe(F.col("_before")))
    return begins.select(
        "user_id", "movie_id", "_current.rating", "_current.rated_at",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(pair).alias("valid_to"),
    )


def ratings_at(history: DataFrame, moment: Column) -> DataFrame:
    """The ratings that were current at ``moment``, one per pair, to rebuild the training data of that time."""
    holds = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(holds).select("user_id", "movie_id", "rating", "rated_at")

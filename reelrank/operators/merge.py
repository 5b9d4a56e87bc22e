"""Merging an upload of new ratings into the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upload_winners(good: DataFrame) -> DataFrame:
    """One row per uploaded pair: the line with the latest rated_at (NULL oldest),
    then the higher rating, then the lower line_no.

    ``max_by`` over a struct ordering key is an ordinary aggregation with
    map-side partial results.
    """
    order_key = F.struct(
        F.col("rated_at").isNotNull().alias("_has_time"),
        F.col("rated_at").alias("_t"),
        F.col("rating").alias("_r"),
        (-F.col("line_no")).alias("_first_line"),
    )
    return good.groupBy("user_id", "movie_id").agg(
        F.max_by(F.struct("rating", "rated_at"), order_key).alias("_w")
    ).select("user_id", "movie_id", "_w.rating", "_w.rated_at")


def merge_upload(ratings: DataFrame, good: DataFrame) -> DataFrame:
    """Ratings with every uploaded pair replaced by its winning upload line.

    Rows of pairs the upload does not touch are kept unchanged, copies too. The
    merge is repeatable: applied again to its own output with the same upload
    it gives the same table. The anti join is keyed on the pair, so a movie or
    user holding many rows does not concentrate in one task.
    """
    winners = upload_winners(good)
    untouched = ratings.select("user_id", "movie_id", "rating", "rated_at").join(
        winners.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti"
    )
    return untouched.unionByName(winners)

"""The grading list: movies offered to new users for grading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import SIGNED_DIGITS_PATTERN


def scan_grading_list(grading_list: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every grading-list row as stored, with ``in_catalog`` from the one-title-per-id catalog."""
    known = catalog.select("movie_id", F.lit(True).alias("_known"))
    return grading_list.join(known, "movie_id", "left").select(
        "movie_id", "title", F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog")
    )


def listed_titles(grading_list: DataFrame) -> DataFrame:
    """One row per listed movie id: the greatest of its titles in code-point order.

    NULL when all of its titles are NULL. ``n_listed`` counts its list rows.
    """
    return grading_list.groupBy("movie_id").agg(
        F.max("title").alias("title"), F.count(F.lit(1)).alias("n_listed")
    )


def parse_grading_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated ``line`` values into ``movie_id, title, error``.

    ``bad_movie_id`` when the first field is not an optional minus and digits
    fitting 64 bits, ``bad_title`` when there is no second field. The title is
    the second field unchanged, possibly empty; later fields are ignored.
    """
    fields = F.split("line", "\t", -1)
    first, title = F.get(fields, 0), F.get(fields, 1)
    movie_id = F.when(first.rlike(SIGNED_DIGITS_PATTERN), first.try_cast("bigint"))
    error = F.when(movie_id.isNull(), F.lit("bad_movie_id")).when(title.isNull(), F.lit("bad_title"))
    return lines.select(movie_id.alias("movie_id"), F.when(error.isNull(), title).alias("title"), error.alias("error"))

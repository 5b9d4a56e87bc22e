"""A dataset kept as raw text: comma-separated ratings and catalog, and a tab-separated grading list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.catalog import extract_catalog, lines_from_text
from reelrank.sources.grading import parse_grading_lines
from reelrank.sources.uploads import parse_rating_lines

RATINGS, CATALOG, GRADING_LIST = "ratings", "catalog", "grading_list"


def write_text_dataset(folder: str, rating_lines: DataFrame, movie_lines: DataFrame, grading_list: DataFrame) -> None:
    """Write the three text files below ``folder``, one entry per line and without headers, replacing earlier ones."""
    entries = F.concat_ws("\t", F.col("movie_id").cast("string"), "title")
    for name, lines in (
        (RATINGS, rating_lines.select("line")),
        (CATALOG, movie_lines.select("line")),
        (GRADING_LIST, grading_list.select(entries.alias("line"))),
    ):
        lines.write.mode("overwrite").option("lineSep", "\n").text(f"{folder}/{name}")


def read_text_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the three files as ``file, user_id, movie_id, rating, title, error``.

    Lines end at a line feed, a carriage return or both; empty lines count.
    ``error`` names the first check that a line fails. Columns that a file
    does not have, or that an error leaves unread, are NULL.
    """
    parts = {
        RATINGS: parse_rating_lines(lines_from_text(spark, f"{folder}/{RATINGS}")),
        CATALOG: extract_catalog(lines_from_text(spark, f"{folder}/{CATALOG}")),
        GRADING_LIST: parse_grading_lines(lines_from_text(spark, f"{folder}/{GRADING_LIST}")),
    }
    types = {"user_id": "bigint", "movie_id": "bigint", "rating": "double", "title": "string", "error": "string"}
    ratings, catalog, listed = (
        rows.select(F.lit(name).alias("file"), *[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for name, rows in parts.items()
    )
    return ratings.unionByName(catalog).unionByName(listed)

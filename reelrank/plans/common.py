"""Inputs shared by the jobs: the tables, the kept rows, the split and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.baseline import movie_means
from reelrank.operators.split import split_ratings
from reelrank.operators.support import DEFAULT_MIN_RATINGS, drop_rare_movies, kept_movies, rating_rows
from reelrank.session import read_table
from reelrank.sources.catalog import catalog_titles, extract_catalog

# The grader the single-user jobs serve, and the id their grades take when they
# must not merge with an existing rater's history.
TARGET_USER = 10000001
NEW_USER_ID = -1
SEED = 42
TEST_FRACTION = 0.1
TOP_K = 20


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def kept_rows(spark: SparkSession, data_dir: str, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    return drop_rare_movies(ratings(spark, data_dir), min_ratings)


def candidate_movie_ids(spark: SparkSession, data_dir: str, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """``movie_id`` of every movie a recommender may offer, from the per-movie counts alone.

    The same set as the kept rows' movies (each kept movie has at least
    ``min_ratings`` rows), found by one partially aggregated pass instead of
    re-reading and de-duplicating the kept rows.
    """
    return kept_movies(ratings(spark, data_dir), min_ratings).select("movie_id")


def kept_movie_means(spark: SparkSession, data_dir: str, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Each kept movie's mean rating and row count over all kept rows, in one pass.

    Every rating row of a kept movie is a kept row, so the means over the
    rating rows of movies with at least ``min_ratings`` rows are the kept
    rows' means; the rarity filter and the averages share one partially
    aggregated shuffle and the kept rows are never materialised.
    """
    means = movie_means(rating_rows(ratings(spark, data_dir)))
    return means.where(F.col("n_ratings") >= F.lit(min_ratings))


def split_rows(spark: SparkSession, data_dir: str, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    return split_ratings(kept_rows(spark, data_dir, min_ratings), SEED, TEST_FRACTION)


def extracted_catalog(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    return extract_catalog(read_table(spark, data_dir, "movie_lines"), keep_line)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per movie id, from the good catalog lines."""
    return catalog_titles(extracted_catalog(spark, data_dir)).select("movie_id", "title")


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "preferences")


def grade_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grade_answers")


def grading_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grading_list")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def as_bigint(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*[F.col(c).cast("bigint").alias(c) if c in cols else F.col(c) for c in df.columns])


# Reference SQL fragments over the raw tables, shared by the per-job reference
# queries: the kept rows (threshold 50) and the seeded hash split.
KEPT_SQL = """kept AS (
  SELECT user_id, movie_id, rating FROM ratings
  WHERE rating IS NOT NULL AND movie_id IN (
    SELECT movie_id FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 50))"""

SPLIT_SQL = KEPT_SQL + """,
split AS (
  SELECT *, substr(md5(concat_ws(':', '42', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))), 1, 8)
            >= 'e6666666' AS is_test
  FROM kept)"""

CATALOG_SQL = """cat_lines AS (
  SELECT line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM movie_lines),
cat_parts AS (
  SELECT line_no, CASE WHEN strpos(t, ',') > 0 THEN substr(t, 1, strpos(t, ',') - 1) ELSE t END AS head,
         CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) END AS rest
  FROM cat_lines),
cat_judged AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(head, '[0-9]+') THEN TRY_CAST(head AS BIGINT) END AS mid,
         CASE WHEN rest IS NULL THEN false
              WHEN starts_with(rest, '"') THEN regexp_matches(rest, '(?s)^"([^"]*(?:""[^"]*)*)"(?:,.*)?$')
              ELSE regexp_matches(rest, '(?s)^[^,]*(?:,[^,]*)?$') END AS ok,
         CASE WHEN starts_with(rest, '"')
              THEN replace(regexp_extract(rest, '(?s)^"([^"]*(?:""[^"]*)*)"(?:,.*)?$', 1), '""', '"')
              ELSE split_part(rest, ',', 1) END AS ttl
  FROM cat_parts),
extracted AS (
  SELECT line_no, mid AS movie_id,
         CASE WHEN mid IS NOT NULL AND ok THEN ttl END AS title,
         CASE WHEN mid IS NULL THEN 'bad_id' WHEN NOT ok THEN 'bad_title' END AS error
  FROM cat_judged),
catalog AS (
  SELECT movie_id, max_by(title, line_no) AS title, count(*) AS n_lines
  FROM extracted WHERE error IS NULL GROUP BY movie_id)"""

"""Data-quality jobs: dirt in the ratings, repeated pairs, late rows and coverage of the grading list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import quality
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged by each of seven checks: missing values, off-scale, copies, repeats, unknown movies, late rows."""
    return quality.rating_quality_report(common.ratings(spark, data_dir), common.catalog(spark, data_dir))


RATING_QUALITY_REPORT_SQL = f"""WITH {CATALOG_SQL},
pairs AS (SELECT user_id, movie_id, count(*) AS n FROM ratings GROUP BY 1, 2)
SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN
  (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM ratings
UNION ALL SELECT 'null_rated_at', count(*) FILTER (WHERE rated_at IS NULL) FROM ratings
UNION ALL SELECT 'extra_copy', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_pair', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM pairs
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings r WHERE r.movie_id NOT IN (SELECT movie_id FROM catalog)
UNION ALL SELECT 'late', count(*) FILTER (WHERE rated_at IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(rated_at) > 86400000000) FROM ratings"""


def duplicate_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated more than once, with how far their values disagree."""
    return quality.duplicate_rating_pairs(common.ratings(spark, data_dir))


DUPLICATE_RATING_PAIRS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per pair: the most recent non-NULL rating."""
    return quality.latest_ratings(common.ratings(spark, data_dir))


LATEST_RATINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
  FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at, n_rows FROM r WHERE rn = 1"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies the catalog does not list."""
    return quality.orphan_ratings(common.ratings(spark, data_dir), common.catalog(spark, data_dir))


ORPHAN_RATINGS_SQL = f"""WITH {CATALOG_SQL}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM ratings
WHERE rating IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog) GROUP BY movie_id"""


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of rating: rows, rows loaded more than a day late, and the longest delay."""
    return quality.late_ratings(common.ratings(spark, data_dir))


LATE_RATINGS_SQL = """
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(rated_at) > 86400000000) AS n_late,
       max((epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000.0) AS max_delay_hours
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""


def grader_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graders who already have ratings, whose grades would merge with their history."""
    return quality.grader_overlap(common.preferences(spark, data_dir), common.ratings(spark, data_dir))


GRADER_OVERLAP_SQL = """
WITH g AS (SELECT user_id, count(*) AS n_grades FROM preferences GROUP BY 1),
r AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY 1),
c AS (SELECT p.user_id, count(DISTINCT p.movie_id) AS n_common_movies
      FROM (SELECT DISTINCT user_id, movie_id FROM preferences) p
      JOIN (SELECT DISTINCT user_id, movie_id FROM ratings) q ON p.user_id = q.user_id AND p.movie_id = q.movie_id
      GROUP BY 1)
SELECT g.user_id, g.n_grades, r.n_ratings, coalesce(c.n_common_movies, 0) AS n_common_movies
FROM g JOIN r ON g.user_id = r.user_id LEFT JOIN c ON g.user_id = c.user_id"""


def grading_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offered movie: known to the catalog, how often rated, kept by the model."""
    return quality.grading_list_coverage(
        common.grading_list(spark, data_dir), common.ratings(spark, data_dir), common.catalog(spark, data_dir), 50
    )


GRADING_LIST_COVERAGE_SQL = f"""WITH {CATALOG_SQL},
l AS (SELECT movie_id, count(*) AS n_listed FROM grading_list GROUP BY 1),
s AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT l.movie_id, c.movie_id IS NOT NULL AS in_catalog, coalesce(s.n, 0) AS n_ratings,
       coalesce(s.n, 0) >= 50 AS kept, l.n_listed
FROM l LEFT JOIN catalog c ON l.movie_id = c.movie_id LEFT JOIN s ON l.movie_id = s.movie_id"""


def rare_grading_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered movies that the rarity filter drops, so graders rate what the model never sees."""
    return quality.rare_listed_movies(common.grading_list(spark, data_dir), common.ratings(spark, data_dir), 50)


RARE_GRADING_MOVIES_SQL = """
WITH l AS (SELECT movie_id, count(*) AS n_listed FROM grading_list GROUP BY 1),
s AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT l.movie_id, s.n AS n_ratings, l.n_listed FROM l JOIN s ON l.movie_id = s.movie_id WHERE s.n < 50"""

"""Jobs over the rating table: support, the rarity filter, the split and the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import baseline, metrics, split, support, titles
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL, KEPT_SQL, SPLIT_SQL


def movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows and distinct raters per movie: the support behind the rarity filter."""
    return support.movie_support(common.ratings(spark, data_dir))


MOVIE_SUPPORT_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""


def rare_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies with fewer than 50 rating rows, which modelling drops."""
    return support.rare_movies(common.ratings(spark, data_dir), 50)


RARE_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id HAVING count(*) < 50"""


def drop_rare_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept rows: every non-NULL rating of a movie with at least 50 rating rows."""
    return common.kept_rows(spark, data_dir, 50)


KEPT_ROWS_SQL = f"WITH {KEPT_SQL} SELECT user_id, movie_id, rating FROM kept"


def movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline model: each kept movie's mean rating over all kept rows."""
    return common.kept_movie_means(spark, data_dir)


MOVIE_MEANS_SQL = f"""WITH {KEPT_SQL}
SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM kept GROUP BY movie_id"""


def user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per user: heavy and sparse raters before fitting."""
    return support.user_support(common.kept_rows(spark, data_dir))


USER_SUPPORT_SQL = f"""WITH {KEPT_SQL}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM kept GROUP BY user_id"""


def support_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies and rows surviving the rarity filter at thresholds 1 to 200."""
    return support.support_threshold_curve(common.ratings(spark, data_dir))


SUPPORT_THRESHOLD_CURVE_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
t(threshold) AS (VALUES (1), (5), (10), (25), (50), (100), (200))
SELECT CAST(t.threshold AS INTEGER) AS threshold, count(s.movie_id) AS n_movies,
       CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_rows,
       coalesce(sum(s.n), 0) / (SELECT sum(n) FROM s) AS share_rows
FROM t LEFT JOIN s ON s.n >= t.threshold GROUP BY t.threshold"""


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie and rating value over the whole rated catalog."""
    return support.rating_histogram(common.ratings(spark, data_dir))


MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n_rows FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with ``is_test`` from the seeded 90/10 hash split."""
    return common.split_rows(spark, data_dir)


TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_SQL} SELECT user_id, movie_id, rating, is_test FROM split"


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies, pairs and mean rating on each side of the split."""
    return split.split_summary(common.split_rows(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_SQL}
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS side, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, avg(rating) AS mean_rating
FROM split GROUP BY is_test"""


def cold_start_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user, movie or both never occur in training."""
    return split.cold_start_rows(common.split_rows(spark, data_dir))


COLD_START_TEST_ROWS_SQL = f"""WITH {SPLIT_SQL},
tu AS (SELECT DISTINCT user_id FROM split WHERE NOT is_test),
tm AS (SELECT DISTINCT movie_id FROM split WHERE NOT is_test),
r AS (
  SELECT s.user_id, s.movie_id,
         CASE WHEN tu.user_id IS NULL AND tm.movie_id IS NULL THEN 'both'
              WHEN tu.user_id IS NULL THEN 'user' WHEN tm.movie_id IS NULL THEN 'movie' END AS reason
  FROM split s LEFT JOIN tu ON s.user_id = tu.user_id LEFT JOIN tm ON s.movie_id = tm.movie_id
  WHERE s.is_test)
SELECT reason, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM r WHERE reason IS NOT NULL GROUP BY reason"""


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row scored with its movie's mean over all kept rows."""
    s = common.split_rows(spark, data_dir)
    means = baseline.movie_means(s.drop("is_test"))
    return baseline.baseline_predictions(split.test_rows(s), means)


BASELINE_PREDICTIONS_SQL = f"""WITH {SPLIT_SQL},
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM kept GROUP BY movie_id)
SELECT s.user_id, s.movie_id, s.rating, m.mean_rating AS prediction
FROM split s JOIN means m ON s.movie_id = m.movie_id WHERE s.is_test"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline error on the test rows, with means over all kept rows, in both forms."""
    s = common.split_rows(spark, data_dir)
    means = baseline.movie_means(s.drop("is_test"))
    return metrics.baseline_error(split.test_rows(s), means)


def baseline_rmse_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline error with movie means fitted on training rows only."""
    s = common.split_rows(spark, data_dir)
    means = baseline.movie_means(split.train_rows(s))
    return metrics.baseline_error(split.test_rows(s), means)


def _baseline_error_sql(means_from: str) -> str:
    return f"""WITH {SPLIT_SQL},
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM {means_from} GROUP BY movie_id),
scored AS (SELECT s.rating, m.mean_rating AS p FROM split s LEFT JOIN means m ON s.movie_id = m.movie_id
           WHERE s.is_test)
SELECT count(*) AS n_test, count(p) AS n_scored,
       sqrt(sum((p - rating) * (p - rating)) / nullif(count(p), 0)) AS rmse,
       sqrt(coalesce(sum((p - rating) * (p - rating)), 0) / nullif(count(*), 0)) AS rmse_compat
FROM scored"""


BASELINE_RMSE_SQL = _baseline_error_sql("kept")
BASELINE_RMSE_TRAIN_ONLY_SQL = _baseline_error_sql("(SELECT * FROM split WHERE NOT is_test)")


USER_OFFSET_DAMPING = 10.0


def bias_baseline_rmse(spark: SparkSession, data_dir: str, damping: float = USER_OFFSET_DAMPING) -> DataFrame:
    """Error of a movie-mean plus user-offset baseline fitted on training rows only.

    A stronger yardstick than the movie mean: each test row is predicted as
    its movie's training mean plus its user's damped mean deviation from the
    movie means (see ``baseline.user_offsets``). Rows of movies without
    training rows stay unscored.
    """
    s = common.split_rows(spark, data_dir)
    train = split.train_rows(s)
    means = baseline.movie_means(train)
    offsets = baseline.user_offsets(train, means, damping)
    return metrics.row_error(baseline.bias_predictions(split.test_rows(s), means, offsets))


BIAS_BASELINE_RMSE_SQL = f"""WITH {SPLIT_SQL},
train AS (SELECT * FROM split WHERE NOT is_test),
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM train GROUP BY movie_id),
offsets AS (SELECT t.user_id, sum(t.rating - m.mean_rating) / (count(*) + {USER_OFFSET_DAMPING}) AS off
            FROM train t JOIN means m ON t.movie_id = m.movie_id GROUP BY t.user_id),
scored AS (SELECT s.rating, m.mean_rating + coalesce(o.off, 0) AS p
           FROM split s LEFT JOIN means m ON s.movie_id = m.movie_id
           LEFT JOIN offsets o ON s.user_id = o.user_id WHERE s.is_test)
SELECT count(*) AS n_test, count(p) AS n_scored,
       sqrt(sum((p - rating) * (p - rating)) / nullif(count(p), 0)) AS rmse,
       sqrt(coalesce(sum((p - rating) * (p - rating)), 0) / nullif(count(*), 0)) AS rmse_compat
FROM scored"""


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with catalog titles, one output row per kept row."""
    kept = common.kept_rows(spark, data_dir)
    return titles.attach_titles(kept, common.catalog(spark, data_dir)).select("user_id", "movie_id", "rating", "title")


RATINGS_WITH_TITLES_SQL = f"""WITH {KEPT_SQL}, {CATALOG_SQL}
SELECT k.user_id, k.movie_id, k.rating, c.title FROM kept k LEFT JOIN catalog c ON k.movie_id = c.movie_id"""


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie means with catalog titles, one output row per movie."""
    means = common.kept_movie_means(spark, data_dir)
    return titles.attach_titles(means, common.catalog(spark, data_dir)).select("movie_id", "mean_rating", "title")


ATTACH_TITLES_SQL = f"""WITH {KEPT_SQL}, {CATALOG_SQL},
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM kept GROUP BY movie_id)
SELECT m.movie_id, m.mean_rating, c.title FROM means m LEFT JOIN catalog c ON m.movie_id = c.movie_id"""


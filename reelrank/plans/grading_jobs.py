"""Jobs over the grading list, graders' preferences and the questionnaire answer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import pair_hash
from reelrank.operators import grades, ranking, split, titles
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL, SPLIT_SQL, TARGET_USER, NEW_USER_ID, SEED
from reelrank.session import source_key, work_path
from reelrank.sources import grading, preferences as prefs


def grading_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offered movie as listed, with whether the catalog knows it."""
    return grading.scan_grading_list(common.grading_list(spark, data_dir), common.catalog(spark, data_dir))


GRADING_LIST_SCAN_SQL = f"""WITH {CATALOG_SQL}
SELECT g.movie_id, g.title, c.movie_id IS NOT NULL AS in_catalog
FROM grading_list g LEFT JOIN catalog c ON g.movie_id = c.movie_id"""


def preferences_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graders' grades as rating rows; rows without a grade are rejected, no range check."""
    return prefs.scan_preferences(common.preferences(spark, data_dir))


PREFERENCES_SCAN_SQL = """
SELECT user_id, movie_id, grade AS rating, graded_at FROM preferences WHERE grade IS NOT NULL"""


def preferences_as_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target grader's grades as rating rows under the id -1, which no rater uses."""
    return prefs.as_user_ratings(common.preferences(spark, data_dir), TARGET_USER, NEW_USER_ID)


PREFERENCES_AS_RATINGS_SQL = f"""
SELECT CAST({NEW_USER_ID} AS BIGINT) AS user_id, movie_id, grade AS rating FROM preferences
WHERE grade IS NOT NULL AND user_id = {TARGET_USER}"""


def preferences_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every grader's grades as headerless tab-separated files and read them back.

    The folder is replaced on each run; the returned rows are what the reader
    of preference files gets back.
    """
    out = out_dir or work_path(spark, "preferences_sink", source_key(data_dir))
    graded = prefs.graded_rows(common.preferences(spark, data_dir))
    prefs.write_preference_files(graded, out)
    return prefs.read_preference_files(spark, out)


PREFERENCES_SINK_SQL = "SELECT user_id, movie_id, grade FROM preferences WHERE grade IS NOT NULL"


def classified_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return grades.classify_answers(grades.distinct_answers(common.grade_answers(spark, data_dir)))


def classify_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each questionnaire answer labelled accepted, skipped or invalid, once per answer event."""
    return classified_answers(spark, data_dir).select(
        "answer_id", "user_id", "seq", "movie_id", "answer", "status", "grade"
    )


ANSWERS_SQL = r"""answers AS (SELECT DISTINCT answer_id, user_id, seq, movie_id, answer, answered_at FROM grade_answers),
answer_numbers AS (
  SELECT *, regexp_replace(answer, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS t FROM answers),
answer_values AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t AS DOUBLE) END AS x FROM answer_numbers),
classified AS (
  SELECT answer_id, user_id, seq, movie_id, answer, answered_at,
         CASE WHEN x = 0 THEN 'skipped' WHEN x > 0 AND x <= 5 THEN 'accepted' ELSE 'invalid' END AS status,
         CASE WHEN x > 0 AND x <= 5 THEN x END AS grade
  FROM answer_values),
firsts AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY seq, answer_id) AS INTEGER) AS position,
         seq, movie_id, grade
  FROM classified WHERE status = 'accepted' QUALIFY position <= 20)"""

CLASSIFY_GRADES_SQL = f"WITH {ANSWERS_SQL} SELECT answer_id, user_id, seq, movie_id, answer, status, grade FROM classified"


def first_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first 20 accepted grades in answer order."""
    return grades.first_grades(classified_answers(spark, data_dir), grades.DEFAULT_QUOTA)


FIRST_GRADES_SQL = f"WITH {ANSWERS_SQL} SELECT user_id, position, seq, movie_id, grade FROM firsts"


def grading_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per questionnaire user: answers by status, movies shown, quota reached, first and last answer."""
    return grades.session_summary(classified_answers(spark, data_dir), grades.DEFAULT_QUOTA)


GRADING_SESSION_SUMMARY_SQL = f"""WITH {ANSWERS_SQL}
SELECT user_id, count(*) AS n_answers, count(*) FILTER (WHERE status = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE status = 'skipped') AS n_skipped, count(*) FILTER (WHERE status = 'invalid') AS n_invalid,
       count(DISTINCT movie_id) AS n_movies_shown, count(*) FILTER (WHERE status = 'accepted') >= 20 AS quota_reached,
       min(answered_at) AS first_at, max(answered_at) AS last_at
FROM classified GROUP BY user_id"""


def collect_preferences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the answer log into per-user preference files of the first 20 grades, in answer order.

    Repeated answer events count once, answers are validated, and each user's
    kept grades are written as ``MOVIE_ID<TAB>GRADE`` lines in seq order. The
    folder is replaced on each run; the returned rows are read back from it.
    """
    out = out_dir or work_path(spark, "collect_preferences", source_key(data_dir))
    kept = first_grades(spark, data_dir)
    prefs.write_preference_files(kept, out, order_by="seq")
    return prefs.read_preference_files(spark, out)


COLLECT_PREFERENCES_SQL = f"WITH {ANSWERS_SQL} SELECT user_id, movie_id, grade FROM firsts"


def shuffled_grading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible random order in which the grading list is offered to the target user."""
    listed = grading.listed_titles(common.grading_list(spark, data_dir))
    keyed = listed.select("movie_id", "title", pair_hash(F.lit(TARGET_USER), F.col("movie_id"), SEED).alias("_h"))
    ordered = ranking.ranked(keyed, [F.col("_h"), F.col("movie_id")])
    return ordered.select(
        F.lit(TARGET_USER).cast("bigint").alias("user_id"),
        F.col("rank").cast("int").alias("position"),
        "movie_id",
        "title",
    )


SHUFFLED_GRADING_ORDER_SQL = f"""
WITH l AS (SELECT movie_id, max(title) AS title FROM grading_list GROUP BY movie_id)
SELECT CAST({TARGET_USER} AS BIGINT) AS user_id,
       CAST(row_number() OVER (ORDER BY md5(concat_ws(':', '{SEED}', '{TARGET_USER}', CAST(movie_id AS VARCHAR))), movie_id)
            AS INTEGER) AS position,
       movie_id, title
FROM l"""


def preference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grader's grades with the titles they were shown on the grading list."""
    listed = grading.listed_titles(common.grading_list(spark, data_dir))
    return titles.preference_report(common.preferences(spark, data_dir), listed)


PREFERENCE_REPORT_SQL = """
WITH l AS (SELECT movie_id, max(title) AS title FROM grading_list GROUP BY movie_id)
SELECT p.user_id, p.movie_id, p.grade, p.graded_at, l.title
FROM preferences p LEFT JOIN l ON p.movie_id = l.movie_id WHERE p.grade IS NOT NULL"""


def training_with_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with every grader's grades appended, the data recommendations are fitted on."""
    train = split.train_rows(common.split_rows(spark, data_dir)).select(
        "user_id", "movie_id", "rating", F.lit("ratings").alias("source")
    )
    graded = prefs.graded_rows(common.preferences(spark, data_dir)).select(
        "user_id", "movie_id", F.col("grade").alias("rating"), F.lit("preferences").alias("source")
    )
    return train.unionByName(graded)


TRAINING_WITH_PREFERENCES_SQL = f"""WITH {SPLIT_SQL}
SELECT user_id, movie_id, rating, 'ratings' AS source FROM split WHERE NOT is_test
UNION ALL
SELECT user_id, movie_id, grade, 'preferences' FROM preferences WHERE grade IS NOT NULL"""

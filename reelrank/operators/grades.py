"""Questionnaire answers: validation, the grade quota and per-user session summaries.

The questionnaire asks for a grade from 1 to 5, or 0 for a movie not seen.
An answer is a number when, after trimming ASCII white space, it is an ASCII
decimal (optional sign, digits with at most one point, optional exponent). A
number equal to 0 is a skip, one above 0 and at most 5 an accepted grade, and
everything else, numbers or not, is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import ANSWER_NUMBER_PATTERN, strip_ascii_space

ACCEPTED = "accepted"
SKIPPED = "skipped"
INVALID = "invalid"
DEFAULT_QUOTA = 20


def distinct_answers(answers: DataFrame) -> DataFrame:
    """One row per answer event: repeated deliveries share an answer_id and are identical."""
    return answers.dropDuplicates(["answer_id"])


def classify_answers(answers: DataFrame) -> DataFrame:
    """Add ``status`` and ``grade`` (the number when accepted, else NULL) to each answer."""
    text = strip_ascii_space(F.col("answer"))
    number = F.when(text.rlike(ANSWER_NUMBER_PATTERN), text.try_cast("double"))
    status = (
        F.when(number == 0, F.lit(SKIPPED))
        .when((number > 0) & (number <= 5), F.lit(ACCEPTED))
        .otherwise(F.lit(INVALID))
    )
    return answers.withColumn("_number", number).select(
        *answers.columns,
        status.alias("status"),
        F.when(status == ACCEPTED, F.col("_number")).alias("grade"),
    )


def first_grades(classified: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Each user's first ``quota`` accepted grades in seq order, with ``position``.

    Skipped and invalid answers use no quota. ``row_number() <= quota`` becomes
    a partial group limit before the shuffle, so even a user with a huge answer
    log ships at most ``quota`` rows per task.
    """
    accepted = classified.where(F.col("status") == ACCEPTED)
    w = Window.partitionBy("user_id").orderBy("seq", "answer_id")
    return (
        accepted.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= F.lit(quota))
        .select("user_id", "position", "seq", "movie_id", "grade")
    )


def session_summary(classified: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Per user: answers by status, movies shown, whether the quota was reached, first and last time."""
    status = F.col("status")
    return (
        classified.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_answers"),
            F.count_if(status == ACCEPTED).alias("n_accepted"),
            F.count_if(status == SKIPPED).alias("n_skipped"),
            F.count_if(status == INVALID).alias("n_invalid"),
            F.count_distinct("movie_id").alias("n_movies_shown"),
            F.min("answered_at").alias("first_at"),
            F.max("answered_at").alias("last_at"),
        )
        .select(
            "user_id", "n_answers", "n_accepted", "n_skipped", "n_invalid", "n_movies_shown",
            (F.col("n_accepted") >= F.lit(quota)).alias("quota_reached"), "first_at", "last_at",
        )
    )

"""Graders' preferences: the grade table reader and the tab-separated preference files.

A preference file holds one ``MOVIE_ID<TAB>GRADE`` line per grade and no
header. Files are written per user in a ``user_id=U`` folder, so the user id
is recoverable from the layout and a reader gets every row back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFERENCE_FILE_SCHEMA = "movie_id BIGINT, grade DOUBLE"
#: Local files get no checksum files beside them: with a file per user, these take as long as the files.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def graded_rows(preferences: DataFrame) -> DataFrame:
    """Preference rows with a grade; repeats are kept and no range check applies.

    Grades read from a file are taken as given, so 0, negative and above-5
    values stay. Rows with a NULL grade are rejected.
    """
    return preferences.where(F.col("grade").isNotNull())


def scan_preferences(preferences: DataFrame) -> DataFrame:
    """Graders' grades as rating rows ``user_id, movie_id, rating, graded_at``."""
    return graded_rows(preferences).select(
        "user_id", "movie_id", F.col("grade").alias("rating"), "graded_at"
    )


def as_user_ratings(preferences: DataFrame, source_user: int, new_user_id: int = -1) -> DataFrame:
    """One grader's grades as rating rows under a chosen user id.

    The new id is meant to be one no rater uses, so the grades never merge with
    an existing rating history.
    """
    return (
        graded_rows(preferences)
        .where(F.col("user_id") == F.lit(source_user))
        .select(
            F.lit(new_user_id).cast("bigint").alias("user_id"),
            "movie_id",
            F.col("grade").alias("rating"),
        )
    )


def write_preference_files(grades: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write ``user_id, movie_id, grade`` rows as per-user preference files.

    The folder is replaced on each run, whatever overwrite mode the session has.
    Each user's rows are brought together, so a user gets one file, and several
    only where adaptive execution splits a very large one. With ``order_by``
    each user's lines are written in that column's order; each user's rows then
    go to one task, which is right for per-user files whose length is bounded
    (a grading quota, say).
    """
    out = grades.select("user_id", "movie_id", "grade").hint("rebalance", "user_id")
    if order_by is not None:
        out = (
            grades.repartition("user_id")
            .sortWithinPartitions("user_id", order_by)
            .select("user_id", "movie_id", "grade")
        )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**NO_CHECKSUM_FILES)
        .partitionBy("user_id")
        .option("sep", "\t")
        .option("header", False)
        .csv(path)
    )


def read_preference_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-user preference files back as ``user_id, movie_id, grade``.

    A few tasks per core list the users' folders, not one task per folder.
    """
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(4 * spark.sparkContext.defaultParallelism))
    try:
        files = (
            spark.read.schema(PREFERENCE_FILE_SCHEMA + ", user_id BIGINT")
            .option("sep", "\t")
            .option("header", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)
    return files.select("user_id", "movie_id", "grade")

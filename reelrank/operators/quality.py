"""Data-quality reports over the raw tables, run before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import HALF_STARS
from reelrank.operators.support import rating_rows, support_counts

LATE_AFTER_SECONDS = 24 * 3600
#: Rating rows that a task groups by pair: some 100 MB.
ROWS_PER_TASK = 250_000


def _delay_micros():
    """Microseconds from rated_at to loaded_at; exact for time-zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", F.col("rated_at"), F.col("loaded_at"))


def rating_quality_report(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per check with the number of ratings rows it flags (a row may be flagged twice).

    Row-level checks are counted in one pass. Extra copies, repeated pairs and
    unknown movies are each an aggregation with map-side partial counts; the
    catalog lookup meets the per-movie counts, not the rating rows. The seven
    single-row results are stacked, never joined.
    """
    rating = F.col("rating")
    late = F.col("rated_at").isNotNull() & (_delay_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    flat = ratings.agg(
        F.count_if(rating.isNull()).alias("null_rating"),
        F.count_if(rating.isNotNull() & ~rating.isin(*HALF_STARS)).alias("off_scale"),
        F.count_if(F.col("rated_at").isNull()).alias("null_rated_at"),
        F.count_if(late).alias("late"),
    )
    row_checks = flat.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("n_rows")) for c in flat.columns])
        ).alias("c")
    ).select("c.*")
    cols = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
    extra = (
        ratings.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("extra_copy").alias("check"), "n_rows")
    )
    repeated = (
        ratings.groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("repeated_pair").alias("check"), "n_rows")
    )
    unknown = (
        ratings.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(catalog.select("movie_id"), "movie_id", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"))
        .select(F.lit("unknown_movie").alias("check"), "n_rows")
    )
    return row_checks.unionByName(extra).unionByName(repeated).unionByName(unknown)


def duplicate_rating_pairs(ratings: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Pairs with two or more rating rows: rows, distinct values, lowest and highest value.

    Few pairs repeat, so counting before the shuffle would only hold most rows in
    memory. The rows are dealt by pair first, about ``rows_per_task`` to a task.
    """
    n_tasks = max(1, -(-ratings.count() // rows_per_task))
    return (
        rating_rows(ratings)
        .select("user_id", "movie_id", "rating")
        .repartition(n_tasks, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_rows") >= 2)
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per pair: greatest rated_at (NULL oldest), then loaded_at, then rating.

    ``max_by`` over a struct ordering key is a plain aggregation, so it is
    combined map-side; no window holds a pair's whole history.
    """
    rows = rating_rows(ratings)
    order_key = F.struct(
        F.col("rated_at").isNotNull().alias("_has_time"),
        F.col("rated_at").alias("_t"),
        F.col("loaded_at").alias("_l"),
        F.col("rating").alias("_r"),
    )
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(
            F.max_by(F.struct("rating", "rated_at"), order_key).alias("_best"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select("user_id", "movie_id", "_best.rating", "_best.rated_at", "n_rows")
    )


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated movies without a good catalog line: rows and distinct users.

    Counting per movie first and anti-joining the small per-movie result keeps
    the join off the rating rows.
    """
    support = rating_rows(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users")
    )
    return support.join(catalog.select("movie_id"), "movie_id", "left_anti")


def late_ratings(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rated_at: rows, rows loaded more than a day late, longest delay in hours."""
    rows = ratings.where(F.col("rated_at").isNotNull())
    delay = _delay_micros()
    return rows.groupBy(F.trunc(F.to_date("rated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("n_late"),
        F.max(delay / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )


def grader_overlap(preferences: DataFrame, ratings: DataFrame) -> DataFrame:
    """Graders who also have ratings: their grade rows, rating rows and movies in both.

    Only graders' ratings are counted; other raters' rows go before the first
    grouping. Both sides are reduced to per-(user, movie) counts before they
    meet, so a heavy rater's history is joined as one row per movie, not per copy.
    """
    grades = preferences.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_g"))
    theirs = ratings.join(preferences.select("user_id").distinct(), "user_id", "left_semi")
    rated = theirs.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_r"))
    both = grades.join(rated, ["user_id", "movie_id"], "full_outer")
    per_user = both.groupBy("user_id").agg(
        F.coalesce(F.sum("_g"), F.lit(0)).alias("n_grades"),
        F.coalesce(F.sum("_r"), F.lit(0)).alias("n_ratings"),
        F.count_if(F.col("_g").isNotNull() & F.col("_r").isNotNull()).alias("n_common_movies"),
    )
    return per_user.where((F.col("n_grades") > 0) & (F.col("n_ratings") > 0))


def outcome_counts(judged: DataFrame) -> DataFrame:
    """Lines per outcome: 'ok' when ``error`` is NULL, else the error."""
    return judged.groupBy(F.coalesce(F.col("error"), F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def conflicting_catalog_ids(good: DataFrame) -> DataFrame:
    """Movie ids with two or more good lines: lines, distinct titles, first and last title."""
    return (
        good.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("title").alias("n_titles"),
            F.min_by("title", "line_no").alias("first_title"),
            F.max_by("title", "line_no").alias("last_title"),
        )
        .where(F.col("n_lines") >= 2)
    )


def grading_list_coverage(grading_list: DataFrame, ratings: DataFrame, catalog: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Per listed movie: known to the catalog, its support, kept or not, and list rows."""
    listed = grading_list.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_listed"))
    support = support_counts(ratings)
    known = catalog.select("movie_id", F.lit(True).alias("_known"))
    n = F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint")
    return (
        listed.join(known, "movie_id", "left")
        .join(support, "movie_id", "left")
        .select(
            "movie_id",
            F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"),
            n.alias("n_ratings"),
            (n >= F.lit(min_ratings)).alias("kept"),
            "n_listed",
        )
    )


def rare_listed_movies(grading_list: DataFrame, ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Listed movies that the rarity filter drops; a never-rated movie is not rare."""
    listed = grading_list.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_listed"))
    rare = support_counts(ratings).where(F.col("n_ratings") < F.lit(min_ratings))
    return listed.join(rare, "movie_id", "inner").select("movie_id", "n_ratings", "n_listed")

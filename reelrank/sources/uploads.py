"""Uploaded rating lines: ``userId,movieId,rating,timestamp``, parsed into typed ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import RATING_NUMBER_PATTERN, SIGNED_DIGITS_PATTERN

TOO_FEW_FIELDS = "too_few_fields"
BAD_USER_ID = "bad_user_id"
BAD_MOVIE_ID = "bad_movie_id"
BAD_RATING = "bad_rating"
UPLOAD_ERRORS = [TOO_FEW_FIELDS, BAD_USER_ID, BAD_MOVIE_ID, BAD_RATING]

# Greatest Unix second that a timestamp can hold: it counts microseconds in 64 bits.
MAX_UNIX_SECONDS = (2**63 - 1) // 10**6


def _id_field(field):
    return F.when(field.rlike(SIGNED_DIGITS_PATTERN), field.try_cast("bigint"))


def parse_rating_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse ``(line_no, line)`` rows into ``line_no, user_id, movie_id, rating, rated_at, error``.

    The line is split on commas, keeping empty fields. The checks run in order
    and ``error`` names the first that fails: fewer than three fields, a user id
    or movie id that is not an optional minus and digits fitting 64 bits, or a
    rating that is not a decimal number once surrounding spaces are removed.
    On error the three values are NULL. ``rated_at`` is the fourth field read
    as whole Unix seconds (a UTC time without zone, like the ratings table)
    when it is digits, else NULL; it never causes an
    error. No range check is applied to the rating. With ``keep_line`` the raw
    text is carried along as ``line``, for quarantines.
    """
    carried = ["line"] if keep_line else []
    fields = F.split(F.col("line"), ",", -1)
    staged = lines.select(
        "line_no",
        *carried,
        F.size(fields).alias("_n"),
        _id_field(F.get(fields, 0)).alias("_user"),
        _id_field(F.get(fields, 1)).alias("_movie"),
        F.btrim(F.get(fields, 2), F.lit(" ")).alias("_rating_text"),
        F.get(fields, 3).alias("_ts"),
    )
    rating = F.when(F.col("_rating_text").rlike(RATING_NUMBER_PATTERN), F.col("_rating_text").try_cast("double"))
    seconds = F.when(F.col("_ts").rlike("^[0-9]+\\z"), F.col("_ts").try_cast("bigint"))
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    rated_at = F.when(seconds <= F.lit(MAX_UNIX_SECONDS), F.timestamp_add("SECOND", seconds, epoch))
    error = (
        F.when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_user").isNull(), F.lit(BAD_USER_ID))
        .when(F.col("_movie").isNull(), F.lit(BAD_MOVIE_ID))
        .when(rating.isNull(), F.lit(BAD_RATING))
    )
    checked = staged.select("line_no", *carried, "_user", "_movie", rating.alias("_rating"), rated_at.alias("rated_at"), error.alias("error"))
    ok = F.col("error").isNull()
    return checked.select(
        "line_no",
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_movie")).alias("movie_id"),
        F.when(ok, F.col("_rating")).alias("rating"),
        "rated_at",
        "error",
        *carried,
    )


def good_upload_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select("line_no", "user_id", "movie_id", "rating", "rated_at")


def upload_quarantine(parsed_with_line: DataFrame) -> DataFrame:
    """Bad lines with their text and error, from a parse made with ``keep_line``."""
    return parsed_with_line.where(F.col("error").isNotNull()).select("line_no", "line", "error")

"""Catalog lines: extraction of movie id and title, and the one-title-per-id catalog.

A catalog line is ``movieId,title,genres``. Titles holding a comma or a double
quote are enclosed in double quotes with inner quotes doubled. Lines are parsed
with built-in string functions only, so parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAD_ID = "bad_id"
BAD_TITLE = "bad_title"

# A quoted title: an opening quote, text in which quotes come only in doubled
# pairs, a closing quote, then nothing or a comma and the remaining fields.
QUOTED_TITLE_PATTERN = '(?s)^"([^"]*(?:""[^"]*)*)"(?:,.*)?\\z'
# An unquoted title: the text up to the first comma, then at most one more
# field, which holds no comma.
UNQUOTED_TITLE_PATTERN = "(?s)^[^,]*(?:,[^,]*)?\\z"


def extract_catalog(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse ``(line_no, line)`` rows into ``line_no, movie_id, title, error``.

    One output row per input row. ``error`` is ``bad_id`` when the text before
    the first comma is not one or more ASCII digits (headers, empty lines,
    missing or prefixed ids), ``bad_title`` when the title cannot be read, and
    NULL on success. A trailing carriage return is dropped first. With
    ``keep_line`` the raw text is carried along as ``line``, for quarantines.
    """
    carried = ["line"] if keep_line else []
    raw = F.col("line")
    text = F.when(raw.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(raw)
    parsed = lines.select("line_no", *carried, text.alias("_text"))
    t = F.col("_text")
    comma = F.instr(t, ",")
    head = F.when(comma > 0, F.expr("substring(_text, 1, instr(_text, ',') - 1)")).otherwise(t)
    rest = F.when(comma > 0, F.expr("substring(_text, instr(_text, ',') + 1)"))
    movie_id = F.when(head.rlike("^[0-9]+\\z"), F.expr("try_cast(regexp_extract(_text, '^([0-9]+)', 1) AS BIGINT)"))
    quoted = rest.startswith('"')
    quoted_ok = rest.rlike(QUOTED_TITLE_PATTERN)
    quoted_title = F.replace(F.regexp_extract(rest, QUOTED_TITLE_PATTERN, 1), F.lit('""'), F.lit('"'))
    plain_ok = rest.rlike(UNQUOTED_TITLE_PATTERN)
    plain_title = F.substring_index(rest, ",", 1)
    title_ok = F.coalesce(F.when(quoted, quoted_ok).otherwise(plain_ok), F.lit(False))
    title = F.when(quoted, quoted_title).otherwise(plain_title)
    with_id = parsed.select("line_no", *carried, movie_id.alias("movie_id"), title_ok.alias("_ok"), title.alias("_title"))
    error = F.when(F.col("movie_id").isNull(), F.lit(BAD_ID)).when(~F.col("_ok"), F.lit(BAD_TITLE))
    return with_id.select(
        "line_no",
        "movie_id",
        F.when(error.isNull(), F.col("_title")).alias("title"),
        error.alias("error"),
        *carried,
    )


def catalog_quarantine(extracted_with_line: DataFrame) -> DataFrame:
    """Lines with an error, with their text, from an extraction made with ``keep_line``."""
    return extracted_with_line.where(F.col("error").isNotNull()).select("line_no", "line", "error")


def good_lines(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("error").isNull()).select("line_no", "movie_id", "title")


def catalog_titles(extracted: DataFrame) -> DataFrame:
    """One title per movie id: the title of its good line with the highest line_no.

    This is the lookup table every title join uses; one row per id, so joins
    against it never multiply rows.
    """
    return (
        good_lines(extracted)
        .groupBy("movie_id")
        .agg(
            F.max_by("title", "line_no").alias("title"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


# What follows the title of a good line, past its comma.
GENRES_PATTERN = '(?s)^[0-9]+,(?:"[^"]*(?:""[^"]*)*"|[^,"][^,]*|),(.*)\\z'
NO_GENRES = "(no genres listed)"


def catalog_genres(extracted_with_line: DataFrame) -> DataFrame:
    """``movie_id, genres`` of every catalog movie, from the line that its title comes from.

    Genres are separated by ``|``; empty parts are dropped and repeated ones
    count once. A movie left without any has the one genre ``NO_GENRES``. Takes
    an extraction made with ``keep_line``.
    """
    good = extracted_with_line.where(F.col("error").isNull())
    shown = good.groupBy("movie_id").agg(F.max_by("line", "line_no").alias("line"))
    field = F.regexp_extract(F.regexp_replace("line", "\r\\z", ""), GENRES_PATTERN, 1)
    names = F.array_distinct(F.filter(F.split(field, "[|]", -1), lambda g: g != ""))
    return shown.select("movie_id", F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(NO_GENRES))).alias("genres"))


def lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as ``(line_no, line)`` rows.

    ``line_no`` rises with the position of the line in the input (file by file,
    then split by split), which is what the later-listing-wins rule needs. It is
    not dense.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )

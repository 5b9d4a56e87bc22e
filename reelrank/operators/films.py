"""Catalog upkeep: ratings per genre, films listed under several ids, and renewal of the grading list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import ASCII_SPACE_CLASS, strip_ascii_space
from reelrank.operators.support import DEFAULT_MIN_RATINGS, rating_rows, support_counts


def genre_report(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, n_movies, n_ratings, mean_rating`` from ``movie_id, genres``.

    Ratings are summed per movie before they meet the genres, so no rating row
    is repeated per genre. Ratings of movies without a catalog line are left
    out; the mean of a genre without ratings is NULL.
    """
    sums = rating_rows(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_total"))
    return (
        movie_genres.join(sums, "movie_id", "left")
        .select(F.explode("genres").alias("genre"), "_n", "_total")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_ratings"),
            F.try_divide(F.sum("_total"), F.sum("_n")).alias("mean_rating"),
        )
    )


def same_films(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id, main_id, n_ratings, film_ratings`` for every catalog movie.

    Movies are one film when their titles agree but for case and white space;
    an empty title agrees with none. The main id is the one with most rating
    rows, the lowest on a tie.
    """
    name = F.lower(strip_ascii_space(F.regexp_replace("title", f"{ASCII_SPACE_CLASS}+", " ")))
    movies = catalog.join(support_counts(ratings), "movie_id", "left").select(
        "movie_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), F.nullif(name, F.lit("")).alias("_name")
    )
    per_film = (
        movies.where(F.col("_name").isNotNull())
        .groupBy("_name")
        .agg(F.max_by("movie_id", F.struct("n_ratings", -F.col("movie_id"))).alias("_main"), F.sum("n_ratings").alias("_sum"))
    )
    return movies.join(per_film, "_name", "left").select(
        "movie_id", F.coalesce("_main", "movie_id").alias("main_id"), "n_ratings", F.coalesce("_sum", "n_ratings").alias("film_ratings")
    )


def with_main_ids(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """The ratings with each movie id replaced by its film's main id; unknown ids stay.

    Only ids that change are looked up: a short list next to the ratings.
    """
    moved = films.where(F.col("main_id") != F.col("movie_id")).select("movie_id", "main_id")
    columns = [F.coalesce("main_id", "movie_id").alias("movie_id") if c == "movie_id" else F.col(c) for c in ratings.columns]
    return ratings.join(moved, "movie_id", "left").select(*columns)


def list_changes(grading_list: DataFrame, support: DataFrame, catalog: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """``movie_id, action, title, n_users``: which listed movies stay or go, and which ones come in.

    A movie is usable with at least ``min_ratings`` rating rows and a catalog
    title row. Each dropped movie makes room for one usable, unlisted movie,
    those with most distinct raters first, ties by id.
    """
    listed = grading_list.select("movie_id").distinct().withColumn("_listed", F.lit(True))
    titled = catalog.select("movie_id", "title", F.lit(True).alias("_titled"))
    movies = listed.join(support, "movie_id", "full").join(titled, "movie_id", "left")
    usable = F.coalesce(F.col("_titled") & (F.col("n_ratings") >= min_ratings), F.lit(False))
    row = lambda action: ["movie_id", action.alias("action"), "title", F.coalesce("n_users", F.lit(0)).alias("n_users")]
    old = movies.where("_listed").select(*row(F.when(usable, F.lit("keep")).otherwise(F.lit("drop"))))
    free = old.where(F.col("action") == "drop").count()
    new = movies.where(F.col("_listed").isNull() & usable).select(*row(F.lit("add")))
    return old.unionByName(new.orderBy(F.desc("n_users"), "movie_id").limit(free))

"""Factor-model jobs around serving: a saved model for new graders, how varied the lists are, and error by support."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import dot
from reelrank.operators import aggregated_als, als, ranking, rating_model, split, support, titles
from reelrank.plans import common, model_jobs, scoring_jobs
from reelrank.plans.common import KEPT_SQL, TOP_K
from reelrank.session import shared_root, source_key, work_path
from reelrank.sources import preferences as prefs


@als.releases_fits
def save_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit ALS on the training rows, without any grader's grades, and save it below ``model_dir``."""
    rows = common.split_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        als.fit_als(split.train_rows(rows)).write().overwrite().save(model_dir)
    finally:
        rows.unpersist()


def recommend_with_model(spark: SparkSession, data_dir: str, model_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best unseen movies for every grader from a saved model, which is not refitted.

    A grader's taste is the user half of one ALS step: the regularised least
    squares fit of their own grades to the saved movie factors. Graders who
    also have a vector in the model are treated alike. Graders without a grade
    for a known movie get no rows.
    """
    shared_root(spark)
    saved = ALSModel.load(model_dir)
    movies = als.movie_factors(saved)
    p = common.preferences(spark, data_dir)
    grades = prefs.graded_rows(p).select("user_id", "movie_id", F.col("grade").alias("rating"))
    tastes = aggregated_als.solve_side(grades, movies, "user_id", "movie_id", saved.rank, als.DEFAULT_REG).checkpoint()
    graders = tastes.select(F.col("id").alias("user_id"))
    seen = ranking.seen_movies(p, common.ratings(spark, data_dir), graders)
    model = aggregated_als.FactorModel(userFactors=tastes, itemFactors=movies, rank=saved.rank)
    top = als.recommend_many(model, graders, movies.select(F.col("id").alias("movie_id")), seen, k)
    return titles.attach_titles(top, common.catalog(spark, data_dir)).select("user_id", "position", "movie_id", "title", "prediction")


def recommend_from_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save a model, then serve every grader from what was saved."""
    model_dir = model_dir or work_path(spark, "recommend_from_saved_model", source_key(data_dir))
    save_model(spark, data_dir, model_dir)
    return recommend_with_model(spark, data_dir, model_dir)


def list_coverage(lists: DataFrame, counts: DataFrame, predictor: str, n_kept: int) -> DataFrame:
    """One row on how varied the lists ``user_id, movie_id`` are.

    ``counts`` has ``movie_id, n_ratings`` and ``n_kept`` is the number of movies
    that could be listed. Without lists the counts are 0 and the shares NULL.
    """
    n_users = lists.agg(F.count_distinct("user_id").alias("n_users")).first()["n_users"]
    per_movie = lists.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_lists")).join(counts, "movie_id", "left")
    n_listed = F.coalesce(F.sum("_lists"), F.lit(0))
    return per_movie.agg(
        F.lit(predictor).alias("predictor"),
        F.lit(n_users).cast("bigint").alias("n_users"),
        n_listed.alias("n_listed"),
        F.count(F.lit(1)).alias("n_movies"),
        F.when(n_listed > 0, F.try_divide(F.count(F.lit(1)), F.lit(n_kept))).alias("coverage"),
        F.try_divide(F.max("_lists"), F.lit(n_users)).alias("top_share"),
        F.try_divide(F.sum(F.col("_lists") * F.col("n_ratings")), F.sum("_lists")).alias("mean_support"),
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether graders' lists differ or all hold the same few movies, for the model and the movie means."""
    counts = support.support_counts(common.ratings(spark, data_dir))
    n_kept = common.candidate_movie_ids(spark, data_dir).count()
    by_model = model_jobs.recommend_for_new_users(spark, data_dir)
    by_mean = scoring_jobs.recommend_by_baseline_all_users(spark, data_dir).select("user_id", "movie_id").checkpoint()
    return list_coverage(by_model, counts, "model", n_kept).unionByName(list_coverage(by_mean, counts, "baseline", n_kept))


BASELINE_COVERAGE_SQL = f"""WITH {KEPT_SQL},
lists AS ({scoring_jobs.RECOMMEND_BY_BASELINE_ALL_USERS_SQL}),
counts AS (SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
listed AS (SELECT movie_id, count(*) AS n FROM lists GROUP BY movie_id)
SELECT 'baseline' AS predictor, count(DISTINCT user_id) AS n_users, count(*) AS n_listed, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) / (SELECT count(DISTINCT movie_id) FROM kept) AS coverage,
       (SELECT max(n) FROM listed) / count(DISTINCT user_id) AS top_share, avg(n_ratings) AS mean_support
FROM lists JOIN counts USING (movie_id)"""


SUPPORT_LEVELS = (1, 5, 10, 25, 50, 100, 200)


@als.releases_fits
def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the model and of the movie means by how often a movie was rated, with no movie dropped.

    Both are fitted on the training side of all rating rows and judged on the
    same test rows: those whose user and movie occur in training.
    """
    shared_root(spark)
    ratings = support.rating_rows(common.ratings(spark, data_dir)).select("user_id", "movie_id", "rating")
    rows = split.split_ratings(ratings, common.SEED, common.TEST_FRACTION).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = rating_model.fit(split.train_rows(rows))
        passed = F.filter(F.array(*map(F.lit, SUPPORT_LEVELS)), lambda level: level <= F.col("n_ratings"))
        means = split.train_rows(rows).groupBy("movie_id").agg(F.avg("rating").alias("_mean"))
        movies = (
            support.support_counts(ratings)
            .select("movie_id", F.array_max(passed).alias("min_ratings"))
            .join(means, "movie_id", "left")
            .join(als.movie_factors(model).select(F.col("id").alias("movie_id"), F.col("features").alias("_movie")), "movie_id", "left")
        )
        users = als.user_factors(model).select(F.col("id").alias("user_id"), F.col("features").alias("_user"))
        guess = dot(F.col("_user"), F.col("_movie"), model.rank)
        judged = (
            split.test_rows(rows)
            .join(users, "user_id", "left")
            .join(movies, "movie_id")
            .select("min_ratings", "movie_id", (guess - F.col("rating")).alias("_model"), (F.col("_mean") - F.col("rating")).alias("_base"))
        )
        scored = F.col("_model").isNotNull()
        return judged.groupBy("min_ratings").agg(
            F.count_distinct("movie_id").alias("n_movies"),
            F.count(F.lit(1)).alias("n_test"),
            F.count("_model").alias("n_scored"),
            F.sqrt(F.avg(F.col("_model") * F.col("_model"))).alias("model_rmse"),
            F.sqrt(F.avg(F.when(scored, F.col("_base") * F.col("_base")))).alias("baseline_rmse"),
        ).checkpoint()
    finally:
        rows.unpersist()


BASELINE_ERROR_BY_SUPPORT_SQL = """WITH
split AS (
  SELECT user_id, movie_id, rating,
         substr(md5(concat_ws(':', '42', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))), 1, 8) >= 'e6666666' AS is_test
  FROM ratings WHERE rating IS NOT NULL),
counts AS (SELECT movie_id, count(*) AS n FROM split GROUP BY movie_id),
means AS (SELECT movie_id, avg(rating) AS mean FROM split WHERE NOT is_test GROUP BY movie_id),
users AS (SELECT DISTINCT user_id, true AS known FROM split WHERE NOT is_test),
judged AS (
  SELECT (SELECT max(l) FROM unnest([1, 5, 10, 25, 50, 100, 200]) AS levels(l) WHERE l <= n) AS min_ratings,
         movie_id, CASE WHEN known THEN mean - rating END AS miss
  FROM split JOIN counts USING (movie_id) LEFT JOIN means USING (movie_id) LEFT JOIN users USING (user_id) WHERE is_test)
SELECT min_ratings, count(DISTINCT movie_id) AS n_movies, count(*) AS n_test, count(miss) AS n_scored,
       sqrt(avg(miss * miss)) AS baseline_rmse
FROM judged GROUP BY min_ratings"""

"""Candidate generation, scoring and error with fixed stand-in factors, and the baseline recommenders.

The stand-in factors are built from the ids alone, so every result here is
exact and can be checked against SQL; the trained-model jobs reuse the same
scoring, error and ranking operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import dot
from reelrank.operators import baseline, factors, metrics, ranking, split, titles
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL, KEPT_SQL, SPLIT_SQL, TARGET_USER, TOP_K


def _standin_factor_tables(spark: SparkSession, data_dir: str):
    r = common.ratings(spark, data_dir)
    users = r.select("user_id").unionByName(common.preferences(spark, data_dir).select("user_id"))
    return factors.standin_user_factors(users), factors.standin_movie_factors(r.select("movie_id"))


def _standin_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    test = split.test_rows(common.split_rows(spark, data_dir))
    uf, mf = _standin_factor_tables(spark, data_dir)
    pairs = test.select("user_id", "movie_id")
    return factors.score_pairs(pairs, uf, mf, factors.STANDIN_RANK), test


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row (copies kept) scored by the dot product of its stand-in factors."""
    return _standin_predictions(spark, data_dir)[0]


STANDIN_SCORE = """(((5 + (movie_id % 4 + 4) % 4) / 2.0)
        + (((user_id % 5 + 5) % 5) - 2) / 2.0 * (((movie_id % 3 + 3) % 3) - 1)
        + (((user_id % 3 + 3) % 3) - 1) / 2.0 * (((movie_id % 5 + 5) % 5) - 2))"""

STANDIN_PREDICTIONS_SQL = f"""{SPLIT_SQL},
factored_users AS (
  SELECT DISTINCT user_id FROM (SELECT user_id FROM ratings UNION ALL SELECT user_id FROM preferences)
  WHERE (user_id % 50 + 50) % 50 <> 49),
predictions AS (
  SELECT s.user_id, s.movie_id, {STANDIN_SCORE.replace('movie_id', 's.movie_id').replace('user_id', 's.user_id')} AS prediction
  FROM split s JOIN factored_users f ON s.user_id = f.user_id
  WHERE s.is_test AND s.movie_id IN (SELECT movie_id FROM ratings))"""

SCORE_PAIRS_SQL = f"WITH {STANDIN_PREDICTIONS_SQL} SELECT user_id, movie_id, prediction FROM predictions"


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stand-in prediction paired with every actual test rating of its pair."""
    predictions, test = _standin_predictions(spark, data_dir)
    return metrics.pair_predictions(predictions, test).select("user_id", "movie_id", "prediction", "rating")


PAIR_PREDICTIONS_SQL = f"""WITH {STANDIN_PREDICTIONS_SQL}
SELECT p.user_id, p.movie_id, p.prediction, s.rating
FROM predictions p JOIN split s ON p.user_id = s.user_id AND p.movie_id = s.movie_id WHERE s.is_test"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stand-in factors on the test rows, textbook and original form."""
    predictions, test = _standin_predictions(spark, data_dir)
    return metrics.model_error(test, predictions)


MODEL_RMSE_SQL = f"""WITH {STANDIN_PREDICTIONS_SQL},
test AS (SELECT user_id, movie_id, rating FROM split WHERE is_test),
per_pair AS (SELECT user_id, movie_id, avg(prediction) AS p FROM predictions GROUP BY 1, 2),
scored AS (SELECT t.rating, pp.p FROM test t LEFT JOIN per_pair pp ON t.user_id = pp.user_id AND t.movie_id = pp.movie_id),
fanout AS (SELECT sum((p.prediction - t.rating) * (p.prediction - t.rating)) AS s
           FROM predictions p JOIN test t ON p.user_id = t.user_id AND p.movie_id = t.movie_id)
SELECT count(*) AS n_test, count(p) AS n_scored,
       sqrt(sum((p - rating) * (p - rating)) / nullif(count(p), 0)) AS rmse,
       sqrt(coalesce((SELECT s FROM fanout), 0) / nullif(count(*), 0)) AS rmse_compat
FROM scored"""


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target user paired with every movie that survived the rarity filter."""
    return ranking.candidate_pairs(common.candidate_movie_ids(spark, data_dir), TARGET_USER)


CANDIDATE_PAIRS_SQL = f"WITH {KEPT_SQL} SELECT DISTINCT CAST({TARGET_USER} AS BIGINT) AS user_id, movie_id FROM kept"


def _target_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    target = spark.range(1).select(F.lit(TARGET_USER).cast("bigint").alias("user_id"))
    p = common.preferences(spark, data_dir).where(F.col("user_id") == TARGET_USER)
    r = common.ratings(spark, data_dir).where(F.col("user_id") == TARGET_USER)
    return ranking.seen_movies(p, r, target)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate movies the target user has neither rated nor graded."""
    pairs = ranking.candidate_pairs(common.candidate_movie_ids(spark, data_dir), TARGET_USER)
    return ranking.exclude_seen(pairs, _target_seen(spark, data_dir))


TARGET_SEEN_SQL = f"""target_seen AS (
  SELECT movie_id FROM preferences WHERE user_id = {TARGET_USER}
  UNION SELECT movie_id FROM ratings WHERE user_id = {TARGET_USER})"""

UNSEEN_CANDIDATES_SQL = f"""WITH {KEPT_SQL}, {TARGET_SEEN_SQL}
SELECT DISTINCT CAST({TARGET_USER} AS BIGINT) AS user_id, movie_id FROM kept
WHERE movie_id NOT IN (SELECT movie_id FROM target_seen)"""


# The stand-in user factors take one of 15 vectors, fixed by (u mod 5, u mod 3).
STANDIN_USER_CLASSES = [(a, b) for a in range(5) for b in range(3)]


def top_k_scores(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every grader with stand-in factors, the k best-scored unseen candidate movies.

    Users with the same stand-in vector share one ranking of the candidates,
    and there are only 15 such vectors. So each candidate is scored once per
    vector class and ranked within its class (a distributed rank, no task
    holds a whole class); each user then takes ranks 1..k + s of their class,
    s being how many candidates they have seen, and drops the seen ones. The
    work is candidates x 15 plus the sum of the users' needs, never users x
    candidates.
    """
    cands = common.candidate_movie_ids(spark, data_dir)
    classes = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in STANDIN_USER_CLASSES])
    user_vec = F.array(F.lit(1.0), (F.col("a") - 2).cast("double") / 2, (F.col("b") - 1).cast("double") / 2)
    per_class = (
        cands.select("movie_id", factors.standin_movie_vector(F.col("movie_id")).alias("_mf"), F.explode(classes).alias("_c"))
        .select("movie_id", "_mf", "_c.a", "_c.b")
        .select("movie_id", "a", "b", dot(user_vec, F.col("_mf"), factors.STANDIN_RANK).alias("prediction"))
    )
    ranked = ranking.ranked(per_class, [F.desc("prediction"), F.asc("movie_id")], groups=["a", "b"])
    graders = (
        common.preferences(spark, data_dir)
        .select("user_id")
        .distinct()
        .where(factors.has_standin_user_factors(F.col("user_id")))
    )
    seen = ranking.seen_movies(common.preferences(spark, data_dir), common.ratings(spark, data_dir), graders)
    counts = ranking.seen_candidate_counts(seen, cands)
    needs = graders.join(counts, "user_id", "left").select(
        "user_id",
        F.pmod(F.col("user_id"), F.lit(5)).cast("int").alias("a"),
        F.pmod(F.col("user_id"), F.lit(3)).cast("int").alias("b"),
        (F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0))).alias("need"),
    )
    top = ranking.top_unseen_by_rank(needs, ranked.select("a", "b", "rank", "movie_id", "prediction"), seen, k, ["a", "b"])
    return top.select("user_id", "position", "movie_id", "prediction")


TOP_K_SCORES_SQL = f"""WITH {KEPT_SQL},
graders AS (SELECT DISTINCT user_id FROM preferences WHERE (user_id % 50 + 50) % 50 <> 49),
cands AS (SELECT DISTINCT movie_id FROM kept),
seen AS (SELECT user_id, movie_id FROM preferences UNION SELECT user_id, movie_id FROM ratings),
scored AS (
  SELECT g.user_id, c.movie_id, {STANDIN_SCORE.replace('movie_id', 'c.movie_id').replace('user_id', 'g.user_id')} AS prediction
  FROM graders g CROSS JOIN cands c
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = g.user_id AND s.movie_id = c.movie_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER) AS position,
       movie_id, prediction
FROM scored QUALIFY position <= 20"""


def recommend_by_baseline(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For the target grader, the k unseen kept movies with the highest mean rating, with titles."""
    means = common.kept_movie_means(spark, data_dir)
    target = F.lit(TARGET_USER).cast("bigint")
    pairs = means.select(target.alias("user_id"), "movie_id", "mean_rating", "n_ratings")
    unseen = ranking.exclude_seen(pairs, _target_seen(spark, data_dir))
    top = ranking.top_k(unseen, k, by=None, score="mean_rating")
    return titles.attach_titles(top, common.catalog(spark, data_dir)).select(
        "user_id", "position", "movie_id", "title", "mean_rating", "n_ratings"
    )


RECOMMEND_BY_BASELINE_SQL = f"""WITH {KEPT_SQL}, {CATALOG_SQL}, {TARGET_SEEN_SQL},
means AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM kept GROUP BY movie_id)
SELECT CAST({TARGET_USER} AS BIGINT) AS user_id,
       CAST(row_number() OVER (ORDER BY m.mean_rating DESC, m.movie_id) AS INTEGER) AS position,
       m.movie_id, c.title, m.mean_rating, m.n_ratings
FROM means m LEFT JOIN catalog c ON m.movie_id = c.movie_id
WHERE m.movie_id NOT IN (SELECT movie_id FROM target_seen)
QUALIFY position <= 20"""


def recommend_by_baseline_all_users(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every grader, the k unseen kept movies with the highest mean rating, with titles.

    All graders share one ranking of the candidates by mean. It is ranked once
    (distributed), and each grader takes ranks 1..k + s, s being how many
    candidates they have seen, then drops the seen ones.
    """
    means = common.kept_movie_means(spark, data_dir)
    ranked = ranking.ranked(means.select("movie_id", "mean_rating"), [F.desc("mean_rating"), F.asc("movie_id")])
    graders = common.preferences(spark, data_dir).select("user_id").distinct()
    seen = ranking.seen_movies(common.preferences(spark, data_dir), common.ratings(spark, data_dir), graders)
    counts = ranking.seen_candidate_counts(seen, means)
    needs = graders.join(counts, "user_id", "left").select(
        "user_id", (F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0))).alias("need")
    )
    top = ranking.top_unseen_by_rank(needs, ranked, seen, k)
    return titles.attach_titles(top, common.catalog(spark, data_dir)).select(
        "user_id", "position", "movie_id", "title", "mean_rating"
    )


RECOMMEND_BY_BASELINE_ALL_USERS_SQL = f"""WITH {KEPT_SQL}, {CATALOG_SQL},
means AS (SELECT movie_id, avg(rating) AS mean_rating FROM kept GROUP BY movie_id),
graders AS (SELECT DISTINCT user_id FROM preferences),
seen AS (SELECT user_id, movie_id FROM preferences UNION SELECT user_id, movie_id FROM ratings),
scored AS (
  SELECT g.user_id, m.movie_id, m.mean_rating FROM graders g CROSS JOIN means m
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = g.user_id AND s.movie_id = m.movie_id)),
top AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, movie_id) AS INTEGER) AS position,
         movie_id, mean_rating
  FROM scored QUALIFY position <= 20)
SELECT t.user_id, t.position, t.movie_id, c.title, t.mean_rating FROM top t LEFT JOIN catalog c ON t.movie_id = c.movie_id"""

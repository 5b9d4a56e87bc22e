"""Factor-model jobs: fitting, evaluation, rank tuning, cross-validation and recommendations.

Every job persists its split input once, fits with ``pyspark.ml`` ALS (rank 10,
10 iterations and regularisation 0.01 unless stated), and cuts the lineage of
its small result with a reliable checkpoint before releasing the cached input,
so the returned DataFrame needs neither the cache nor the models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import aggregated_als, als, baseline, factors, metrics, pair_ranking, ranking, rating_model, split, titles, variety
from reelrank.operators.split import assign_folds
from reelrank.operators.support import drop_rare_movies, rating_rows
from reelrank.plans import common
from reelrank.plans.common import SPLIT_SQL, TARGET_USER, TOP_K
from reelrank.session import shared_root, short_lived_shuffles
from reelrank.sources import preferences as prefs
from reelrank.sources.catalog import catalog_genres

SWEEP_RANKS = (2, 5, 10, 20, 30, 40, 50, 60)
CV_RANKS = (2, 5, 10, 20)
CV_FOLDS = 5
AGEING_FROM = datetime(2024, 1, 1)


def _persisted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)  # a missing checkpoint folder shows before the fit, not after it
    return common.split_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _settle(df: DataFrame) -> DataFrame:
    """Materialise a small result in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


@als.releases_fits
def fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factor tables of ALS fitted on the training rows."""
    s = _persisted_split(spark, data_dir)
    try:
        model = rating_model.fit(split.train_rows(s))
        return _settle(factors.factor_table(als.user_factors(model), als.movie_factors(model)))
    finally:
        s.unpersist()


@als.releases_fits
def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row whose user and movie occur in training, with the model's prediction."""
    s = _persisted_split(spark, data_dir)
    try:
        model = rating_model.fit(split.train_rows(s))
        test = split.test_rows(s).select("user_id", "movie_id", "rating")
        return _settle(als.predict_pairs(model, test).select("user_id", "movie_id", "rating", "prediction"))
    finally:
        s.unpersist()


def _model_error_row(model, test: DataFrame) -> DataFrame:
    return metrics.model_error(test, als.predict_pairs(model, test.select("user_id", "movie_id")))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole evaluation run: ALS error on the hold-out beside the per-movie mean baseline.

    Rare movies are dropped, a seeded tenth is held out, ALS is fitted on the
    rest, and the baseline's means are taken over all kept rows.
    """
    return _evaluate(spark, data_dir, rating_model.fit)


def evaluate_model_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation run with ALS fitted by per-id partial aggregation.

    Same split, baseline and columns as ``evaluate_model``; the factors come
    from ``aggregated_als.fit``, whose work per movie or user is spread over
    every task holding its rows, for ratings where one id holds a large share.
    """
    return _evaluate(spark, data_dir, aggregated_als.fit)


@als.releases_fits
def _evaluate(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    s = _persisted_split(spark, data_dir)
    try:
        train, test = split.train_rows(s), split.test_rows(s)
        model = fit(train)
        model_row = _model_error_row(model, test).select(F.lit("model").alias("predictor"), "*")
        means = baseline.movie_means(s.drop("is_test"))
        base_row = metrics.baseline_error(test, means).select(F.lit("baseline").alias("predictor"), "*")
        return _settle(model_row.unionByName(base_row))
    finally:
        s.unpersist()


def _sweep(spark: SparkSession, s: DataFrame, ranks: Sequence[int], reg: float = als.DEFAULT_REG) -> DataFrame:
    """One fit per rank on the same persisted split, then the baseline's error.

    Returns one row per rank (``rank, n_test, n_scored, rmse, rmse_compat``)
    and ``baseline_rmse_compat`` on every row. Each rank's error row is
    settled before the next fit, so no model outlives its own step.
    """
    train, test = split.train_rows(s), split.test_rows(s)
    s.count()  # fills the cache before the first fit, which releases what it cached
    rows = []
    with rating_model.fitting(train) as fit:
        for r in ranks:
            with als.fits_released(spark):
                model = fit(rank=r, reg=reg)
                err = _model_error_row(model, test).select(
                    F.lit(r).cast("int").alias("rank"), "*", F.lit(None).cast("double").alias("baseline_rmse_compat")
                )
                rows.append(_settle(err))
    means = baseline.movie_means(s.drop("is_test"))
    base = metrics.baseline_error(test, means).select(
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("n_test"),
        F.lit(None).cast("bigint").alias("n_scored"),
        F.lit(None).cast("double").alias("rmse"),
        F.lit(None).cast("double").alias("rmse_compat"),
        F.col("rmse_compat").alias("baseline_rmse_compat"),
    )
    stacked = base
    for row in rows:
        stacked = stacked.unionByName(row)
    # The window spans one row per rank plus the baseline row.
    everything = Window.partitionBy()
    spread = stacked.select(
        "rank", "n_test", "n_scored", "rmse", "rmse_compat",
        F.max("baseline_rmse_compat").over(everything).alias("baseline_rmse_compat"),
    )
    return _settle(spread.where(F.col("rank").isNotNull()))


@als.releases_fits
def rank_sweep(spark: SparkSession, data_dir: str, ranks: Sequence[int] = SWEEP_RANKS) -> DataFrame:
    """ALS error at each candidate rank on one hold-out, beside the baseline's error."""
    s = _persisted_split(spark, data_dir)
    try:
        return _sweep(spark, s, ranks)
    finally:
        s.unpersist()


STRONG_REG = 0.1


@als.releases_fits
def rank_sweep_regularised(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = SWEEP_RANKS, reg: float = STRONG_REG
) -> DataFrame:
    """The rank sweep at a stronger regularisation (0.1 unless given).

    With the default 0.01 the larger ranks overfit the training rows; at 0.1
    the error stays near its best as the rank grows. Same columns as
    ``rank_sweep``, same split and baseline.
    """
    s = _persisted_split(spark, data_dir)
    try:
        return _sweep(spark, s, ranks, reg)
    finally:
        s.unpersist()


def pick_best_rank(sweep: DataFrame, ranks: Sequence[int], metric: str = "rmse_compat") -> DataFrame:
    """The rank with the lowest error; a NULL error never wins, the earlier listed rank wins a tie."""
    order = F.array_position(F.array(*[F.lit(int(r)) for r in ranks]), F.col("rank"))
    return sweep.where(F.col(metric).isNotNull()).orderBy(F.asc(metric), order).limit(1)


@als.releases_fits
def best_rank(spark: SparkSession, data_dir: str, ranks: Sequence[int] = SWEEP_RANKS) -> DataFrame:
    """The rank with the lowest test error in a rank sweep."""
    s = _persisted_split(spark, data_dir)
    try:
        sweep = _sweep(spark, s, ranks)
        return _settle(pick_best_rank(sweep, ranks).select("rank", "rmse_compat"))
    finally:
        s.unpersist()


@als.releases_fits
def tune_rank(spark: SparkSession, data_dir: str, ranks: Sequence[int] = SWEEP_RANKS) -> DataFrame:
    """The whole tuning run: sweep ranks, pick the best, refit at it and report it beside the baseline."""
    s = _persisted_split(spark, data_dir)
    try:
        sweep = _sweep(spark, s, ranks)
        chosen = pick_best_rank(sweep, ranks).select("rank").first()
        if chosen is None:
            raise ValueError("no rank gave a finite error; check the rarity threshold and the split")
        r = int(chosen["rank"])
        train, test = split.train_rows(s), split.test_rows(s)
        refit = rating_model.fit(train, rank=r)
        none = F.lit(None).cast("double")
        model_row = _model_error_row(refit, test).select(
            "rmse", "rmse_compat", none.alias("baseline_rmse"), none.alias("baseline_rmse_compat")
        )
        means = baseline.movie_means(s.drop("is_test"))
        base_row = metrics.baseline_error(test, means).select(
            none.alias("rmse"), none.alias("rmse_compat"),
            F.col("rmse").alias("baseline_rmse"), F.col("rmse_compat").alias("baseline_rmse_compat"),
        )
        # Two single rows, each filling the other's empty columns.
        both = model_row.unionByName(base_row).agg(
            *[F.max(c).alias(c) for c in ["rmse", "rmse_compat", "baseline_rmse", "baseline_rmse_compat"]]
        )
        return _settle(both.select(F.lit(r).cast("int").alias("best_rank"), "*"))
    finally:
        s.unpersist()


@als.releases_fits
def cross_validate_rank(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = CV_RANKS, n_folds: int = CV_FOLDS
) -> DataFrame:
    """Choose the rank by k-fold cross-validation on the kept rows.

    Folds come from the pair hash, so copies of a pair share a fold. For each
    rank and fold, ALS is fitted on the other folds and scored (textbook rmse)
    on the fold's rows whose user and movie occur in training.
    """
    folded = assign_folds(common.kept_rows(spark, data_dir), n_folds, common.SEED).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        errors = []
        folded.count()  # as in the sweep
        for f in range(n_folds):
            train = folded.where(F.col("fold") != f).drop("fold")
            held = folded.where(F.col("fold") == f).drop("fold")
            with rating_model.fitting(train) as fit:
                for r in ranks:
                    with als.fits_released(spark):
                        err = _model_error_row(fit(rank=r), held).select(
                            F.lit(r).cast("int").alias("rank"), F.lit(f).alias("fold"), "rmse"
                        )
                        errors.append(_settle(err))
        table = errors[0]
        for e in errors[1:]:
            table = table.unionByName(e)
        per_rank = table.groupBy("rank").agg(
            F.avg("rmse").alias("mean_rmse"), F.count("rmse").cast("int").alias("n_folds")
        )
        order = F.array_position(F.array(*[F.lit(int(r)) for r in ranks]), F.col("rank"))
        best = per_rank.where(F.col("mean_rmse").isNotNull()).orderBy("mean_rmse", order).limit(1).select(
            "rank", F.lit(True).alias("_best")
        )
        out = per_rank.join(F.broadcast(best), "rank", "left").select(
            "rank", "mean_rmse", "n_folds", F.coalesce(F.col("_best"), F.lit(False)).alias("is_best")
        )
        return _settle(out)
    finally:
        folded.unpersist()


@als.releases_fits
def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: int = TARGET_USER, k: int = TOP_K, fit=rating_model.fit
) -> DataFrame:
    """The whole recommendation run for one grader.

    The grader's grades are added to the training rows, ALS is fitted, and the
    k best-predicted kept movies the grader has neither graded nor rated are
    returned with titles. ``fit`` may be ``aggregated_als.fit`` where one
    movie or user holds a large share of the rows; scoring needs only the
    factor tables.
    """
    s = _persisted_split(spark, data_dir)
    try:
        p = common.preferences(spark, data_dir).where(F.col("user_id") == F.lit(user_id))
        grades = prefs.graded_rows(p).select("user_id", "movie_id", F.col("grade").alias("rating"))
        train = split.train_rows(s).unionByName(grades)
        model = fit(train)
        seen = ranking.seen_movies(p, common.ratings(spark, data_dir).where(F.col("user_id") == F.lit(user_id)))
        cands = ranking.candidate_movies(s)
        top = als.recommend_one(model, user_id, cands, seen, k)
        out = titles.attach_titles(top, common.catalog(spark, data_dir)).select(
            "user_id", "position", "movie_id", "title", "prediction"
        )
        return _settle(out)
    finally:
        s.unpersist()


def _model_for_graders(spark: SparkSession, data_dir: str, s: DataFrame) -> tuple:
    """The model fitted with all graders' grades added, the graders, and the movies that each has graded or rated."""
    p = common.preferences(spark, data_dir)
    grades = prefs.graded_rows(p).select("user_id", "movie_id", F.col("grade").alias("rating"))
    model = rating_model.fit(split.train_rows(s).unionByName(grades))
    graders = grades.select("user_id").distinct()
    return model, graders, ranking.seen_movies(p, common.ratings(spark, data_dir), graders)


@als.releases_fits
def recommend_varied_lists(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every grader's k unseen movies, chosen so that a list mixes genres at a bounded cost in predicted rating."""
    s = _persisted_split(spark, data_dir)
    try:
        model, graders, seen = _model_for_graders(spark, data_dir, s)
        genres = catalog_genres(common.extracted_catalog(spark, data_dir, keep_line=True))
        top = variety.recommend_varied(model, graders, ranking.candidate_movies(s), seen, genres, k)
        named = titles.attach_titles(top, common.catalog(spark, data_dir))
        return _settle(named.select("user_id", "position", "movie_id", "title", "prediction", "likeness"))
    finally:
        s.unpersist()


@als.releases_fits
def recommend_for_new_users(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Batch recommendations for every grader from one model fitted with all graders' grades."""
    s = _persisted_split(spark, data_dir)
    try:
        model, graders, seen = _model_for_graders(spark, data_dir, s)
        top = als.recommend_many(model, graders, ranking.candidate_movies(s), seen, k)
        out = titles.attach_titles(top, common.catalog(spark, data_dir)).select(
            "user_id", "position", "movie_id", "title", "prediction"
        )
        return _settle(out)
    finally:
        s.unpersist()


@als.releases_fits
def recommend_for_all_raters(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Batch top-k unseen movies for every training user, from one model fitted on the training rows."""
    s = _persisted_split(spark, data_dir)
    try:
        train = split.train_rows(s)
        model = rating_model.fit(train)
        users = train.select("user_id").distinct()
        seen = common.ratings(spark, data_dir).select("user_id", "movie_id").distinct()
        top = als.recommend_many(model, users, ranking.candidate_movies(train), seen, k)
        out = titles.attach_titles(top, common.catalog(spark, data_dir)).select(
            "user_id", "position", "movie_id", "title", "prediction"
        )
        return _settle(out)
    finally:
        s.unpersist()


HOLDOUT_FOLDS = 5
LIKED_GRADE = 4.0


def _top_by_mean(means: DataFrame, graders: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Each grader's k unseen movies with the highest mean, from one shared ranking."""
    ranked = ranking.ranked(means.select("movie_id", "mean_rating"), [F.desc("mean_rating"), F.asc("movie_id")])
    counts = ranking.seen_candidate_counts(seen, means)
    needs = graders.join(counts, "user_id", "left").select(
        "user_id", (F.lit(k) + F.coalesce(F.col("n_seen"), F.lit(0))).alias("need")
    )
    return ranking.top_unseen_by_rank(needs, ranked, seen, k)


def _hit_row(predictor: str, top: DataFrame, liked: DataFrame) -> DataFrame:
    hits = liked.join(top.select("user_id", "movie_id", F.lit(True).alias("_hit")), ["user_id", "movie_id"], "left")
    return hits.agg(
        F.count_distinct("user_id").alias("n_graders"),
        F.count(F.lit(1)).alias("n_liked"),
        F.count("_hit").alias("n_hits"),
    ).select(
        F.lit(predictor).alias("predictor"),
        "n_graders",
        "n_liked",
        "n_hits",
        (F.col("n_hits") / F.nullif(F.col("n_liked"), F.lit(0))).alias("hit_rate"),
    )


def _holdout_inputs(spark: SparkSession, data_dir: str, s: DataFrame, n_folds: int, liked_grade: float):
    """Fitting rows, graders, their excluded movies, candidates and liked held-out pairs.

    Each grader's graded pairs are put in ``n_folds`` folds by the pair hash
    (copies of a pair share a fold) and fold 0 is held out; the fitting rows
    are the training rows plus the other folds' grades.
    """
    p = common.preferences(spark, data_dir)
    folded = assign_folds(prefs.graded_rows(p), n_folds, common.SEED)
    held = folded.where(F.col("fold") == 0)
    grades = folded.where(F.col("fold") != 0).select("user_id", "movie_id", F.col("grade").alias("rating"))
    fit_rows = split.train_rows(s).unionByName(grades)

    held_pairs = held.select("user_id", "movie_id").distinct()
    graders = held_pairs.select("user_id").distinct()
    visible = p.join(held_pairs, ["user_id", "movie_id"], "left_anti")
    seen = ranking.seen_movies(visible, common.ratings(spark, data_dir), graders)
    cands = ranking.candidate_movies(s)

    latest = held.groupBy("user_id", "movie_id").agg(F.max(F.struct("graded_at", "grade")).alias("_last"))
    liked = (
        latest.where(F.col("_last.grade") >= F.lit(liked_grade))
        .select("user_id", "movie_id")
        .join(cands, "movie_id", "left_semi")
        .join(seen, ["user_id", "movie_id"], "left_anti")
    )
    return fit_rows, graders, seen, cands, liked


@als.releases_fits
def grader_holdout_hit_rate(
    spark: SparkSession,
    data_dir: str,
    k: int = TOP_K,
    n_folds: int = HOLDOUT_FOLDS,
    liked_grade: float = LIKED_GRADE,
    reg: float = als.DEFAULT_REG,
) -> DataFrame:
    """How often the top-k recommendations find movies a grader liked but kept back.

    Judges recommendations rather than rating error. Each grader's graded pairs
    are put in ``n_folds`` folds by the pair hash (copies of a pair share a
    fold) and fold 0 is held out. ALS is fitted on the training rows plus the
    other folds' grades, and every grader with a held-out grade gets the k best
    kept movies they have not graded in the other folds nor rated. A held-out
    pair counts as liked when its latest grade (the higher one on a tie) is at
    least ``liked_grade`` and it can be recommended at all: a kept movie the
    grader has not rated. ``hit_rate`` is hits over liked pairs; the movie-mean
    recommender over the same graders and exclusions is reported beside it.
    ``reg`` is the ALS regularisation.
    """
    s = _persisted_split(spark, data_dir)
    try:
        fit_rows, graders, seen, cands, liked = _holdout_inputs(spark, data_dir, s, n_folds, liked_grade)
        model = rating_model.fit(fit_rows, reg=reg)
        model_top = als.recommend_many(model, graders, cands, seen, k)
        # The kept rows' means cover exactly the candidate movies.
        means = baseline.movie_means(s.drop("is_test"))
        mean_top = _top_by_mean(means, graders, seen, k)
        out = _hit_row("model", model_top, liked).unionByName(_hit_row("baseline", mean_top, liked))
        return _settle(out)
    finally:
        s.unpersist()


HIT_RATE_RANKS = (2, 10, 30)
HIT_RATE_REGS = (0.01, 0.1)


@als.releases_fits
def grader_holdout_hit_rate_by_rank(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = HIT_RATE_RANKS,
    regs: Sequence[float] = HIT_RATE_REGS,
    k: int = TOP_K,
    n_folds: int = HOLDOUT_FOLDS,
    liked_grade: float = LIKED_GRADE,
) -> DataFrame:
    """The grader hold-out hit rate of ALS at each rank and regularisation.

    Tunes the model for recommendations rather than rating error: same hold-out,
    exclusions and liked pairs as ``grader_holdout_hit_rate``, one ALS fit per
    (rank, reg) pair, and the movie-mean ranking's hit rate as a row with NULL
    rank and reg. The hold-out inputs are persisted once and shared by every fit.
    """
    s = _persisted_split(spark, data_dir)
    kept = []
    try:
        fit_rows, graders, seen, cands, liked = _holdout_inputs(spark, data_dir, s, n_folds, liked_grade)
        fit_rows, graders, seen, cands, liked = [
            d.persist(StorageLevel.MEMORY_AND_DISK) for d in (fit_rows, graders, seen, cands, liked)
        ]
        kept = [fit_rows, graders, seen, cands, liked]
        means = baseline.movie_means(s.drop("is_test"))
        out = _hit_row("baseline", _top_by_mean(means, graders, seen, k), liked).select(
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("reg"), "*"
        )
        with rating_model.fitting(fit_rows) as fit:
            for reg in regs:
                for rank in ranks:
                    model = fit(rank=int(rank), reg=float(reg))
                    top = als.recommend_many(model, graders, cands, seen, k)
                    row = _hit_row("model", top, liked).select(
                        F.lit(int(rank)).alias("rank"), F.lit(float(reg)).alias("reg"), "*"
                    )
                    # Settle each fit's one-row result so the model is not needed later.
                    out = out.unionByName(_settle(row))
        return _settle(out)
    finally:
        for d in kept:
            d.unpersist()
        s.unpersist()


@als.releases_fits
def model_ageing(spark: SparkSession, data_dir: str, fitted_at: datetime = AGEING_FROM) -> DataFrame:
    """How a model that was fitted at a past date does in each later month, beside the movies' means of that date.

    It learns from the rows loaded before ``fitted_at``, of movies that had
    enough of them by then, and is judged on ratings both given and loaded since.
    Ratings of users or movies it never saw count in ``n_test`` but not in ``n_scored``.
    """
    shared_root(spark)
    rows, moment = common.ratings(spark, data_dir), F.lit(fitted_at).cast("timestamp_ntz")
    train = drop_rare_movies(rows.where(F.col("loaded_at") < moment)).persist(StorageLevel.MEMORY_AND_DISK)
    since = rating_rows(rows).where((F.col("loaded_at") >= moment) & (F.col("rated_at") >= moment))
    test = since.select("user_id", "movie_id", "rating", "rated_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            predictions = test.select("user_id", "movie_id", F.lit(0.0).alias("prediction")).limit(0)
        else:
            predictions = als.predict_pairs(rating_model.fit(train), test.select("user_id", "movie_id").distinct())
        return _settle(metrics.error_by_month(test, predictions, baseline.movie_means(train)))
    finally:
        train.unpersist()
        test.unpersist()


MODEL_AGEING_SQL = """
WITH old AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND loaded_at < TIMESTAMP '2024-01-01'),
train AS (SELECT * FROM old WHERE movie_id IN (SELECT movie_id FROM old GROUP BY movie_id HAVING count(*) >= 50)),
means AS (SELECT movie_id, avg(rating) AS mean FROM train GROUP BY movie_id),
test AS (
  SELECT *, user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train) AS scored
  FROM ratings LEFT JOIN means USING (movie_id)
  WHERE rating IS NOT NULL AND loaded_at >= TIMESTAMP '2024-01-01' AND rated_at >= TIMESTAMP '2024-01-01')
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_test, count(*) FILTER (WHERE scored) AS n_scored,
       sqrt(avg((mean - rating) ** 2) FILTER (WHERE scored)) AS baseline_rmse
FROM test GROUP BY 1"""


@als.releases_fits
def evaluate_pair_ranking(spark: SparkSession, data_dir: str, k: int = TOP_K, liked_rating: float = LIKED_GRADE) -> DataFrame:
    """How well three predictors rank held-out liked movies: factors fitted on pairs of movies, the rating model, and popularity.

    All are fitted on the training rows. Users who like movies in both parts are
    judged, over the training rows' movies that they have no training rows for.
    """
    s = _persisted_split(spark, data_dir)
    try:
        train = split.train_rows(s)
        liked = s.groupBy("user_id", "movie_id", "is_test").agg(F.avg("rating").alias("mean")).where(F.col("mean") >= liked_rating).checkpoint()
        likes = liked.where("not is_test").select("user_id", "movie_id")
        held_out = liked.where("is_test").select("user_id", "movie_id").join(likes.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
        support = train.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
        seen = train.select("user_id", "movie_id").distinct()
        n_users = held_out.select("user_id").distinct().count()
        pairs = pair_ranking.fit(likes, support)
        rating = rating_model.fit(train)
        one = likes.select(F.col("user_id").alias("id")).distinct().withColumn("features", F.array(F.lit(1.0)))
        predictors = {
            "pairs": (pairs.userFactors, pairs.itemFactors),
            "factors": (als.user_factors(rating), als.movie_factors(rating)),
            "support": (one, support.select(F.col("movie_id").alias("id"), F.array("n").alias("features"))),
        }
        rows = []
        for name, (users, movies) in predictors.items():
            quality = pair_ranking.ranking_quality(pair_ranking.held_out_places(held_out, users, movies, seen), k)
            rows.append(_settle(quality.select(F.lit(name).alias("predictor"), F.lit(n_users).cast("bigint").alias("n_users"), "n_liked", "hit_rate", "auc")))
        return _settle(reduce(DataFrame.unionByName, rows))
    finally:
        s.unpersist()


# What popularity alone reaches in evaluate_pair_ranking.
RANKING_BY_SUPPORT_SQL = f"""WITH {SPLIT_SQL},
liked AS (SELECT user_id, movie_id, is_test FROM split GROUP BY ALL HAVING avg(rating) >= 4),
support AS (SELECT movie_id, count(*) AS n FROM split WHERE NOT is_test GROUP BY 1),
judged AS (SELECT user_id FROM liked WHERE is_test INTERSECT SELECT user_id FROM liked WHERE NOT is_test),
open AS (
  SELECT user_id, support.movie_id, n, (user_id, support.movie_id) IN (SELECT (user_id, movie_id) FROM liked WHERE is_test) AS good
  FROM judged, support WHERE (user_id, support.movie_id) NOT IN (SELECT (user_id, movie_id) FROM split WHERE NOT is_test)),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS position FROM open),
won AS (
  SELECT a.user_id, avg(CASE WHEN a.n > b.n THEN 1.0 WHEN a.n = b.n THEN 0.5 ELSE 0 END) AS auc
  FROM open a JOIN open b ON a.user_id = b.user_id AND a.good AND NOT b.good GROUP BY 1)
SELECT (SELECT count(*) FROM judged) AS n_users, count(*) FILTER (WHERE good) AS n_liked,
       count(*) FILTER (WHERE good AND position <= 20) / count(*) FILTER (WHERE good) AS hit_rate, (SELECT avg(auc) FROM won) AS auc
FROM placed"""

"""Factor-model jobs: laws that hold whatever the trained values are, and brute-force comparisons."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import  split
from reelrank.plans import common, model_jobs, rating_jobs
from reelrank.plans.model_jobs import pick_best_rank


def _finite(v):
    return v is not None and math.isfinite(v)


def test_fit_factors_shape_and_user_law(spark, small_dir):
    s = common.split_rows(spark, small_dir)
    train = split.train_rows(s).toPandas()
    f = model_jobs.fit_factors(spark, small_dir).toPandas()
    users = f[f.side == "user"].set_index("id")["features"]
    movies = f[f.side == "movie"].set_index("id")["features"]
    assert set(users.index) == set(train.user_id)
    assert set(movies.index) == set(train.movie_id)
    assert all(len(v) == 10 and all(math.isfinite(x) for x in v) for v in f.features)
    # Users are solved last: each vector solves (Y'Y + reg * n * I) x = Y'r over its own rows.
    for uid, rows in list(train.groupby("user_id"))[:25]:
        y = np.array([movies[m] for m in rows.movie_id], dtype=np.float64)
        r = rows.rating.to_numpy(dtype=np.float64)
        a = y.T @ y + 0.01 * len(r) * np.eye(10)
        x = np.linalg.solve(a, y.T @ r)
        got = np.array(users[uid], dtype=np.float64)
        assert np.linalg.norm(got - x) <= 1e-3 * max(1.0, np.linalg.norm(x))


def test_test_predictions_cover_known_pairs(spark, small_dir):
    s = common.split_rows(spark, small_dir)
    train = split.train_rows(s)
    test = split.test_rows(s)
    known = (
        test.join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    )
    got = model_jobs.test_predictions(spark, small_dir)
    assert got.count() == known.count()
    assert sorted(tuple(r) for r in got.select("user_id", "movie_id", "rating").collect()) == sorted(
        tuple(r) for r in known.select("user_id", "movie_id", "rating").collect()
    )
    assert all(_finite(r.prediction) for r in got.collect())


def test_evaluate_model_rows(spark, small_dir):
    rows = {r.predictor: r for r in model_jobs.evaluate_model(spark, small_dir).collect()}
    base = rating_jobs.baseline_rmse(spark, small_dir).first()
    assert set(rows) == {"model", "baseline"}
    assert rows["baseline"].n_test == base.n_test == rows["model"].n_test
    assert rows["baseline"].rmse == pytest.approx(base.rmse)
    assert rows["baseline"].rmse_compat == pytest.approx(base.rmse_compat)
    assert rows["model"].n_scored <= rows["model"].n_test
    assert _finite(rows["model"].rmse) and _finite(rows["model"].rmse_compat)


def _check_recommendation_laws(recs, kept_movies, seen, k=20):
    assert recs.groupby("user_id").size().max() <= k
    for uid, rows in recs.groupby("user_id"):
        rows = rows.sort_values("position")
        assert list(rows.position) == list(range(1, len(rows) + 1))
        p = list(rows.prediction)
        assert all(a >= b for a, b in zip(p, p[1:]))
        assert set(rows.movie_id) <= kept_movies
        assert not (set(rows.movie_id) & seen.get(uid, set()))


def _seen_pairs(seen):
    out = {}
    for r in seen.collect():
        out.setdefault(r.user_id, set()).add(r.movie_id)
    return out


def test_best_rank_tie_and_null(spark):
    sweep = spark.createDataFrame(
        [(2, 0.9), (5, 0.8), (10, 0.8), (20, None)], "rank INT, rmse_compat DOUBLE"
    )
    assert pick_best_rank(sweep, (2, 5, 10, 20)).first()["rank"] == 5


def test_rank_sweep_and_best(spark, small_dir):
    ranks = (2, 5)
    sweep = model_jobs.rank_sweep(spark, small_dir, ranks).collect()
    base = rating_jobs.baseline_rmse(spark, small_dir).first()
    assert sorted(r["rank"] for r in sweep) == [2, 5]
    assert all(r.baseline_rmse_compat == pytest.approx(base.rmse_compat) for r in sweep)
    assert all(r.n_test == base.n_test for r in sweep)
    tuned = model_jobs.tune_rank(spark, small_dir, ranks).first()
    assert tuned.best_rank in ranks
    assert tuned.baseline_rmse == pytest.approx(base.rmse)


def test_cross_validation_picks_one_rank(spark, small_dir):
    rows = model_jobs.cross_validate_rank(spark, small_dir, ranks=(2, 5)).collect()
    assert sorted(r["rank"] for r in rows) == [2, 5]
    assert sum(r.is_best for r in rows) == 1
    assert all(r.n_folds == 5 and _finite(r.mean_rmse) for r in rows)
    best = [r for r in rows if r.is_best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in rows)


def test_folds_keep_pair_copies_together(spark, small_dir):
    folded = split.assign_folds(common.kept_rows(spark, small_dir), 5)
    per_pair = folded.groupBy("user_id", "movie_id").agg(F.count_distinct("fold").alias("n"))
    assert per_pair.where("n > 1").count() == 0
    assert set(r.fold for r in folded.select("fold").distinct().collect()) <= set(range(5))


def test_regularised_sweep_shares_split_and_baseline(spark, small_dir):
    ranks = (2, 5)
    plain = {r["rank"]: r for r in model_jobs.rank_sweep(spark, small_dir, ranks).collect()}
    strong = {r["rank"]: r for r in model_jobs.rank_sweep_regularised(spark, small_dir, ranks).collect()}
    assert sorted(strong) == [2, 5]
    for r in ranks:
        assert strong[r].n_test == plain[r].n_test
        assert strong[r].baseline_rmse_compat == pytest.approx(plain[r].baseline_rmse_compat)
        assert _finite(strong[r].rmse)
    # The stronger regularisation reaches the fit: the errors move.
    assert any(strong[r].rmse != pytest.approx(plain[r].rmse, abs=1e-9) for r in ranks)


def _fold(user, movie, n_folds, seed=42):
    import hashlib

    head = hashlib.md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:8]
    return int(head, 16) % n_folds


def _brute_holdout_baseline(spark, data_dir, k=20, n_folds=5, liked_grade=4.0):
    """Hits of the movie-mean recommender, recomputed grader by grader in pandas."""
    kept = common.kept_rows(spark, data_dir).toPandas()
    prefs = common.preferences(spark, data_dir).toPandas()
    rated = common.ratings(spark, data_dir).select("user_id", "movie_id").toPandas()
    means = kept.groupby("movie_id").rating.mean()
    order = sorted(means.index, key=lambda m: (-means[m], m))
    graded = prefs[prefs.grade.notna()].copy()
    graded["fold"] = [_fold(u, m, n_folds) for u, m in zip(graded.user_id, graded.movie_id)]
    held = graded[graded.fold == 0]
    held_pairs = set(zip(held.user_id, held.movie_id))
    seen = {}
    for u, m in zip(prefs.user_id, prefs.movie_id):
        if (u, m) not in held_pairs:
            seen.setdefault(u, set()).add(m)
    for u, m in zip(rated.user_id, rated.movie_id):
        seen.setdefault(u, set()).add(m)
    liked, hits = 0, 0
    graders = set()
    for (u, m), rows in held.groupby(["user_id", "movie_id"]):
        last = rows.sort_values(["graded_at", "grade"]).iloc[-1]
        if last.grade < liked_grade or m not in means.index or m in seen.get(u, set()):
            continue
        top = [c for c in order if c not in seen.get(u, set())][:k]
        graders.add(u)
        liked += 1
        hits += m in top
    return len(graders), liked, hits


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_holdout_hit_rate_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = {r.predictor: r for r in model_jobs.grader_holdout_hit_rate(spark, data_dir).collect()}
    n_graders, n_liked, n_hits = _brute_holdout_baseline(spark, data_dir)
    base = rows["baseline"]
    assert (base.n_graders, base.n_liked, base.n_hits) == (n_graders, n_liked, n_hits)
    model = rows["model"]
    assert (model.n_graders, model.n_liked) == (n_graders, n_liked)
    assert 0 <= model.n_hits <= model.n_liked
    if n_liked:
        assert model.hit_rate == pytest.approx(model.n_hits / n_liked)


def test_holdout_hit_rate_by_rank_grid(spark, small_dir):
    ranks, regs = (2, 5), (0.01, 0.1)
    rows = model_jobs.grader_holdout_hit_rate_by_rank(spark, small_dir, ranks=ranks, regs=regs).collect()
    n_graders, n_liked, n_hits = _brute_holdout_baseline(spark, small_dir)
    base = [r for r in rows if r.predictor == "baseline"]
    assert len(base) == 1 and base[0]["rank"] is None and base[0].reg is None
    assert (base[0].n_graders, base[0].n_liked, base[0].n_hits) == (n_graders, n_liked, n_hits)
    model = {(r["rank"], r.reg): r for r in rows if r.predictor == "model"}
    assert set(model) == {(k, g) for k in ranks for g in regs}
    for r in model.values():
        assert (r.n_graders, r.n_liked) == (n_graders, n_liked)
        assert 0 <= r.n_hits <= r.n_liked

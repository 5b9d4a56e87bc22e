import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from reelrank.operators import als
from reelrank.plans import common
from reelrank.plans import serving_jobs as s
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def model_dir(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model") / "als")
    s.save_model(spark, sf_dir, folder)
    return folder


def test_saved_model_serves_graders_as_brute_force_does(spark, sf_dir, model_dir):
    movies = {r.id: np.array(r.features, float) for r in als.movie_factors(ALSModel.load(model_dir)).collect()}
    preferences = common.preferences(spark, sf_dir).collect()
    rated = {(r.user_id, r.movie_id) for r in common.ratings(spark, sf_dir).select("user_id", "movie_id").distinct().collect()}
    got = {}
    for r in s.recommend_with_model(spark, sf_dir, model_dir).collect():
        got.setdefault(r.user_id, {})[r.position] = (r.movie_id, r.prediction)
    graders = {p.user_id for p in preferences if p.grade is not None and p.movie_id in movies}
    assert set(got) == graders
    for user in graders:
        mine = [p for p in preferences if p.user_id == user]
        usable = [p for p in mine if p.grade is not None and p.movie_id in movies]
        y = np.stack([movies[p.movie_id] for p in usable])
        x = np.linalg.solve(y.T @ y + 0.01 * len(y) * np.eye(y.shape[1]), y.T @ np.array([p.grade for p in usable]))
        seen = {p.movie_id for p in mine}
        scores = {m: v @ x for m, v in movies.items() if m not in seen and (user, m) not in rated}
        best = sorted(scores.values(), reverse=True)[:20]
        assert sorted(got[user]) == list(range(1, len(best) + 1))
        for position, (movie, prediction) in got[user].items():
            assert prediction == pytest.approx(scores[movie], abs=1e-3)
            assert prediction == pytest.approx(best[position - 1], abs=1e-3)


def test_baseline_lists_coverage_matches_reference_sql(spark, sf_dir):
    rows = s.recommendation_coverage(spark, sf_dir)
    assert assert_same(rows.where("predictor = 'baseline'"), sf_dir, s.BASELINE_COVERAGE_SQL) == 1
    model = rows.where("predictor = 'model'").first()
    assert 0 < model.coverage <= 1 and 0 < model.top_share <= 1


def test_coverage_without_lists(spark):
    lists = spark.createDataFrame([], "user_id LONG, movie_id LONG")
    counts = spark.createDataFrame([(1, 5)], "movie_id LONG, n_ratings LONG")
    assert tuple(s.list_coverage(lists, counts, "model", 3).first()) == ("model", 0, 0, 0, None, None, None)


@pytest.mark.parametrize("tables", ["odd_dir", "sf_dir"])
def test_error_by_support_counts_all_test_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = s.error_by_support(spark, data_dir)
    assert assert_same(rows.drop("model_rmse"), data_dir, s.BASELINE_ERROR_BY_SUPPORT_SQL) > 0
    assert all((r.model_rmse is None) == (r.n_scored == 0) and (not r.n_scored or math.isfinite(r.model_rmse)) for r in rows.collect())

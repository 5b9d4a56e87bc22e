import numpy as np
import pytest
from reelrank.operators.aggregated_als import initial_factors
from reelrank.plans import model_jobs as m
from tests.oracle import duck


def factors(spark, matrix):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(matrix)], "id long, features array<double>")


def all_pairs_user(movies, liked, reg):
    """One user's least squares over every (liked, any) pair of movies, pair by pair."""
    apart = np.array([movies[i] - other for i in liked for other in movies])
    n = len(movies)
    return np.linalg.solve(apart.T @ apart / n + (reg * len(liked) + 1e-9) * np.eye(movies.shape[1]), apart.sum(axis=0) / n)


def test_report_equals_reference_sql_and_pairs_beat_chance(spark, sf_dir):
    got = {r.predictor: r for r in m.evaluate_pair_ranking(spark, sf_dir).collect()}
    assert set(got) == {"pairs", "factors", "support"}
    want = duck(sf_dir, m.RANKING_BY_SUPPORT_SQL).iloc[0]
    assert tuple(got["support"])[1:] == pytest.approx((want.n_users, want.n_liked, want.hit_rate, want.auc))
    assert got["pairs"].auc > got["support"].auc > 0.5

import pytest

from reelrank.plans import scoring_jobs as s
from tests.oracle import assert_same

CASES = [
    (s.score_pairs, s.SCORE_PAIRS_SQL),
    (s.pair_predictions, s.PAIR_PREDICTIONS_SQL),
    (s.model_rmse, s.MODEL_RMSE_SQL),
    (s.candidate_pairs, s.CANDIDATE_PAIRS_SQL),
    (s.unseen_candidates, s.UNSEEN_CANDIDATES_SQL),
    (s.top_k_scores, s.TOP_K_SCORES_SQL),
    (s.recommend_by_baseline, s.RECOMMEND_BY_BASELINE_SQL),
    (s.recommend_by_baseline_all_users, s.RECOMMEND_BY_BASELINE_ALL_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql) >= 0

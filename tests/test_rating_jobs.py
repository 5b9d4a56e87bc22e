import pytest
from reelrank.plans import common
from reelrank.plans import rating_jobs as j
from tests.oracle import assert_same

CASES = [
    (j.movie_support, j.MOVIE_SUPPORT_SQL),
    (j.rare_movies, j.RARE_MOVIES_SQL),
    (j.drop_rare_movies, j.KEPT_ROWS_SQL),
    (j.movie_means, j.MOVIE_MEANS_SQL),
    (j.user_support, j.USER_SUPPORT_SQL),
    (j.support_threshold_curve, j.SUPPORT_THRESHOLD_CURVE_SQL),
    (j.movie_rating_histogram, j.MOVIE_RATING_HISTOGRAM_SQL),
    (j.train_test_split, j.TRAIN_TEST_SPLIT_SQL),
    (j.split_summary, j.SPLIT_SUMMARY_SQL),
    (j.cold_start_test_rows, j.COLD_START_TEST_ROWS_SQL),
    (j.baseline_predictions, j.BASELINE_PREDICTIONS_SQL),
    (j.baseline_rmse, j.BASELINE_RMSE_SQL),
    (j.baseline_rmse_train_only, j.BASELINE_RMSE_TRAIN_ONLY_SQL),
    (j.bias_baseline_rmse, j.BIAS_BASELINE_RMSE_SQL),
    (j.ratings_with_titles, j.RATINGS_WITH_TITLES_SQL),
    (j.attach_titles, j.ATTACH_TITLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql) >= 0

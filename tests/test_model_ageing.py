from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelrank.plans import model_jobs as m
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["odd_dir", "sf_dir"])
def test_all_but_the_model_error_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = m.model_ageing(spark, data_dir)
    assert got.columns == ["month", "n_test", "n_scored", "model_rmse", "baseline_rmse"]
    assert assert_same(got.drop("model_rmse"), data_dir, m.MODEL_AGEING_SQL) > 0
    errors = [r.model_rmse for r in got.collect() if r.n_scored]
    assert errors and all(0 < e < 5 for e in errors)


def test_without_earlier_ratings_nothing_is_scored(spark, small_dir):
    got = m.model_ageing(spark, small_dir, datetime(1990, 1, 1))
    assert got.where(F.col("n_test") == 0).count() == 0
    assert {(r.n_scored, r.model_rmse, r.baseline_rmse) for r in got.collect()} == {(0, None, None)}

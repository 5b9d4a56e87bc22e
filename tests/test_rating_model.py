import numpy as np
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from reelrank.operators import als, rating_model
from reelrank.operators.aggregated_als import FactorModel


def _rows(spark):
    pairs = spark.range(3000).select((F.col("id") % 101).alias("user_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 37).alias("movie_id"))
    return pairs.withColumn("rating", 1.0 + F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)))


def test_one_busy_movie_is_shared_by_tasks(spark):
    rows = _rows(spark)
    assert rating_model.busiest(rows) == (3000, rows.where("movie_id = 7").count())
    assert isinstance(rating_model.fit(rows, max_iter=1), ALSModel)
    assert isinstance(rating_model.fit(rows, max_iter=1, rows_per_block=500), FactorModel)


def test_blocks_follow_the_rows_and_not_the_cluster(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(als, "fit_als", lambda *args: seen.append(args[-1]))
    rows = _rows(spark).where("movie_id <> 7")
    for n in (1, 9):
        rating_model.fit(rows.repartition(n), rows_per_block=70)
        rating_model.fit(rows.repartition(n))
    assert seen == [-(-rows.count() // 70), als.BLOCKS] * 2


def test_both_fits_err_alike(spark):
    rows = _rows(spark)

    def error(model):
        found = als.predict_pairs(model, rows.select("user_id", "movie_id").distinct()).join(rows, ["user_id", "movie_id"])
        return found.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]

    plain, shared = (error(rating_model.fit(rows, rank=4, reg=0.05, rows_per_block=n)) for n in (10**6, 500))
    assert np.isclose(plain, shared, rtol=0.1)


def test_users_scored_in_slices_get_the_same_lists(spark, monkeypatch):
    rows = _rows(spark)
    model = als.fit_als(rows, max_iter=2)
    lists = lambda: sorted((r.user_id, r.position, r.movie_id, round(r.prediction, 9)) for r in als.recommend_many(model, rows, rows, rows.where("user_id < 50"), 5).collect())
    whole = lists()
    monkeypatch.setattr(als, "SCORES_AT_ONCE", 100)
    assert lists() == whole != []

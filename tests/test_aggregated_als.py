"""ALS by partial aggregation: brute-force iterations in numpy, plan shape, and the evaluation run."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import aggregated_als
from reelrank.plans import model_jobs


def _hot_movie_rows():
    # Movie 1 holds most rows, as a hot key would; user 7 rates one pair twice.
    rows = [(u, 1, float(1 + u % 5)) for u in range(1, 41)]
    rows += [(u, 2 + u % 3, float(1 + (u * 7) % 5)) for u in range(1, 41, 2)]
    rows += [(7, 4, 2.0), (7, 4, 2.0), (3, 5, 4.5), (4, 5, 1.0)]
    return rows


def _numpy_als(rows, users0, rank, max_iter, reg):
    """Plain ALS over Python dicts from the given starting user factors."""
    users = {k: np.asarray(v, dtype=np.float64) for k, v in users0.items()}
    movies = {}

    def solve(fixed, key_pos, other_pos):
        grouped = {}
        for r in rows:
            grouped.setdefault(r[key_pos], []).append((fixed[r[other_pos]], r[2]))
        out = {}
        for k, items in grouped.items():
            y = np.stack([f for f, _ in items])
            b = np.array([x for _, x in items])
            a = y.T @ y + reg * len(items) * np.eye(rank)
            out[k] = np.linalg.solve(a, y.T @ b).astype(np.float32).astype(np.float64)
        return out

    for _ in range(max_iter):
        movies = solve(users, 1, 0)
        users = solve(movies, 0, 1)
    return users, movies


def test_fit_matches_numpy_iterations(spark):
    rows = _hot_movie_rows()
    train = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    rank, iters, reg = 3, 4, 0.05
    start = aggregated_als.initial_factors(train.select(train.user_id.alias("id")), rank, 42).collect()
    users0 = {r.id: r.features for r in start}
    assert all(len(v) == rank and abs(np.linalg.norm(v) - 1) < 1e-5 for v in users0.values())
    want_users, want_movies = _numpy_als(rows, users0, rank, iters, reg)
    model = aggregated_als.fit(train, rank=rank, max_iter=iters, reg=reg, seed=42)
    got_users = {r.id: np.asarray(r.features) for r in model.userFactors.collect()}
    got_movies = {r.id: np.asarray(r.features) for r in model.itemFactors.collect()}
    assert got_users.keys() == want_users.keys() and got_movies.keys() == want_movies.keys()
    for k, v in want_users.items():
        assert np.allclose(got_users[k], v, atol=1e-4)
    for k, v in want_movies.items():
        assert np.allclose(got_movies[k], v, atol=1e-4)


def test_starting_factors_take_a_norm_once_per_id(spark):
    plan = aggregated_als.initial_factors(spark.range(5), 3, 42)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "sqrt(" in plan and "sqrt(" not in plan.split("lambdafunction(cast((", 1)[1].split(" as float)")[0]


def test_sums_combine_before_the_shuffle(spark):
    rows = _hot_movie_rows()
    train = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    users = aggregated_als.initial_factors(train.select(train.user_id.alias("id")), 3, 42)
    plan = aggregated_als.solve_side(train, users, "movie_id", "user_id", 3, 0.05)._jdf.queryExecution().executedPlan().toString()
    # Sums per movie are taken below the exchange on movie_id and merged above it.
    above, below = plan.split("hashpartitioning(movie_id")
    assert "MapInArrow" in above and "sums" in above and "MapInArrow" in below


def test_a_hot_movie_leaves_each_task_as_one_row(spark):
    rows = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"), F.lit(2.0).alias("rating"), F.array(F.lit(1.0), F.lit(2.0)).alias("features"))
    partial = rows.repartition(3).mapInArrow(aggregated_als._adder("movie_id", 2), "movie_id BIGINT, sums BINARY").collect()
    assert len(partial) == 3
    assert sum(np.frombuffer(r.sums) for r in partial).tolist() == [60_000, 120_000, 240_000, 120_000, 240_000, 60_000]


def test_evaluation_run(spark, small_dir):
    rows = {r.predictor: r for r in model_jobs.evaluate_model_aggregated(spark, small_dir).collect()}
    plain = {r.predictor: r for r in model_jobs.evaluate_model(spark, small_dir).collect()}
    assert set(rows) == {"model", "baseline"}
    assert rows["model"].n_test == plain["model"].n_test
    assert rows["baseline"].rmse == pytest.approx(plain["baseline"].rmse)
    assert math.isfinite(rows["model"].rmse) and rows["model"].n_scored <= rows["model"].n_test


def test_bounded_movie_factors_keep_ratings_in_place(spark):
    rows = _hot_movie_rows()
    train = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    movies = aggregated_als.initial_factors(train.select(train.movie_id.alias("id")), 3, 42)
    step = aggregated_als.solve_side(train, movies, "user_id", "movie_id", 3, 0.05, broadcast_fixed=True)
    plan = step._jdf.queryExecution().executedPlan().toString()
    # The rating rows join by broadcast; the only shuffle on user_id carries partial sums.
    assert "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning(user_id") == 1


def test_placed_ratings_stay_put_in_the_movie_step(spark):
    rows = _hot_movie_rows()
    train = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    placed = train.withColumn("_salt", F.pmod(F.xxhash64("movie_id"), F.lit(4)).cast("int")).repartition(8, "user_id", "_salt")
    users = aggregated_als.initial_factors(train.select(train.user_id.alias("id")), 3, 42)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = aggregated_als.solve_side(placed, users, "movie_id", "user_id", 3, 0.05, salts=4)
        plan = step._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The rating rows are shuffled once, by the placement; the join adds an exchange only for the factors.
    assert plan.count("hashpartitioning(user_id#") == 2
    assert plan.count("REPARTITION_BY_NUM") == 1

"""Approximate statistics within their stated error, and physical plans that keep the work distributed."""

import math

from pyspark.sql import functions as F

from reelrank.operators import quality
from reelrank.plans import approx_jobs, common, grading_jobs, rating_jobs, scoring_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_raters_within_error(spark, odd_dir):
    exact = {r.movie_id: r.n_users for r in rating_jobs.movie_support(spark, odd_dir).collect()}
    approx = {r.movie_id: r.approx_users for r in approx_jobs.approx_distinct_raters(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[m] - n) / n for m, n in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert all(abs(approx[m] - n) <= max(1, 0.02 * n) for m, n in exact.items() if n <= 100)


def test_movies_with_few_raters_take_small_sketches(spark, odd_dir):
    # Rows of a hash aggregate have a fixed width, that of a full sketch.
    plan = _plan(approx_jobs.approx_distinct_raters(spark, odd_dir))
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan


def test_repeated_pairs_are_grouped_in_tasks_of_bounded_size(spark):
    rows = spark.range(1000).selectExpr("id % 300 AS user_id", "id % 3 AS movie_id", "CAST(id % 5 AS DOUBLE) AS rating")
    found = quality.duplicate_rating_pairs(rows, rows_per_task=100)
    # The only shuffle deals the rows to ten tasks.
    assert _plan(found).count("Exchange") == 1 and ", 10), REPARTITION_BY_NUM" in _plan(found)
    assert found.count() == 300 and found.agg(F.sum("n_rows")).first()[0] == 1000


def test_approx_support_quantiles_rank_bound(spark, odd_dir):
    support = sorted(r.n_ratings for r in rating_jobs.movie_support(spark, odd_dir).collect())
    n = len(support)
    for r in approx_jobs.approx_support_quantiles(spark, odd_dir).collect():
        lo, hi = math.floor(r.p * n - 0.01 * n), math.ceil(r.p * n + 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(support) if v == r.support]
        assert ranks and any(lo <= k <= hi for k in ranks), (r.p, r.support)


def test_approx_median_rating_rank_bound(spark, odd_dir):
    kept = common.kept_rows(spark, odd_dir).toPandas()
    got = {r.movie_id: r for r in approx_jobs.approx_median_rating(spark, odd_dir).collect()}
    for movie, rows in kept.groupby("movie_id"):
        values = sorted(rows.rating)
        n = len(values)
        r = got[movie]
        assert r.n_ratings == n
        lo, hi = math.floor(n / 2 - 0.01 * n), math.ceil(n / 2 + 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_rating]
        assert any(lo <= k <= hi for k in ranks), (movie, r.median_rating)


def test_approx_top_movies(spark, odd_dir):
    counts = sorted(((r.n_ratings, r.movie_id) for r in rating_jobs.movie_support(spark, odd_dir).collect()), reverse=True)
    got = approx_jobs.approx_top_movies(spark, odd_dir).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 21))
    truth = dict((m, c) for c, m in counts)
    assert all(truth[r.movie_id] == r.est_ratings for r in got)
    est = [r.est_ratings for r in got]
    assert est == sorted(est, reverse=True)


def test_no_python_in_batch_plans(spark, odd_dir):
    for job in [rating_jobs.drop_rare_movies, grading_jobs.classify_grades, scoring_jobs.top_k_scores,
                scoring_jobs.recommend_by_baseline_all_users]:
        plan = _plan(job(spark, odd_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_group_limits_are_pushed_below_the_shuffle(spark, odd_dir):
    plan = _plan(grading_jobs.first_grades(spark, odd_dir))
    assert "WindowGroupLimit" in plan
    single = _plan(scoring_jobs.recommend_by_baseline(spark, odd_dir))
    assert "TakeOrderedAndProject" in single


def test_scans_read_only_needed_columns(spark, odd_dir):
    df = rating_jobs.drop_rare_movies(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(rating)" in plan

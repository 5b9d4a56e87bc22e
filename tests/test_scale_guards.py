"""Results that must not depend on sampling, session settings, tied scores or unusual ids."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelrank.operators import als, support
from reelrank.plans import model_jobs
from reelrank.sources import preferences, uploads


def test_batch_recommendations_break_ties_by_id_and_score_candidates_only(spark):
    factors = "id int, features array<float>"
    model = SimpleNamespace(
        userFactors=spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], factors),
        itemFactors=spark.createDataFrame([(i, [1.0, float(i % 7)]) for i in range(300)], factors),
    )
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    candidates = spark.createDataFrame([(i,) for i in range(10, 250)] + [(999,)], "movie_id long")
    seen = spark.createDataFrame([(1, 10), (1, 12), (1, 5), (2, 13), (2, 999)], "user_id long, movie_id long")
    got = {u: [] for u in (1, 2, 3)}
    for r in als.recommend_many(model, users, candidates, seen, 20).orderBy("user_id", "position").collect():
        got[r.user_id].append(r.movie_id)
    assert got[1] == [11, *range(13, 32)]
    assert got[2] == [i for i in range(14, 250) if i % 7 == 6][:20]
    assert got[3] == []


def test_fit_refuses_ids_beyond_32_bits(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="(?i)integer"):
            als.fit_als(spark.createDataFrame([(2**32 + 1, 1, 3.0)], "user_id long, movie_id long, rating double"), max_iter=1)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_fit_does_not_follow_the_partitioning(spark):
    rows = spark.range(3000).select((F.col("id") % 60).alias("user_id"), (F.col("id") * 7 % 101).alias("movie_id"), (1 + F.col("id") % 5).cast("double").alias("rating"))
    one, many = (als.user_factors(als.fit_als(rows.repartition(n), max_iter=3)).orderBy("id").collect() for n in (1, 9))
    for a, b in zip(one, many, strict=True):
        assert list(a.features) == pytest.approx(list(b.features), abs=1e-2)


def test_late_timestamps_are_kept(spark):
    lines = spark.createDataFrame([(1, "1,2,3,1735689600000"), (2, "1,2,3,99999999999999999")], "line_no long, line string")
    got = {r.line_no: r.kept for r in uploads.parse_rating_lines(lines).select("line_no", F.col("rated_at").isNotNull().alias("kept")).collect()}
    assert got == {1: True, 2: False}


def test_rarity_filter_moves_no_rating_row_or_splits_each_movie(spark, monkeypatch):
    rows = spark.range(900).select(F.col("id").alias("user_id"), F.when(F.col("id") < 800, 1).otherwise(F.col("id") % 50).cast("long").alias("movie_id"), F.lit(3.0).alias("rating"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = support.drop_rare_movies(rows, 50)
        monkeypatch.setattr(support, "BROADCAST_MOVIES", 0)
        many = support.drop_rare_movies(rows, 50)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (few, many)]
        found = [sorted(map(tuple, df.collect())) for df in (few, many)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plans[0]
    assert "_part" in plans[1].split("hashpartitioning(")[1].split(")")[0]
    assert found[0] == found[1] == sorted((1, u, 3.0) for u in range(900) if u < 800 or u % 50 == 1)


def test_each_user_gets_one_preference_file(spark, tmp_path):
    rows = spark.range(400).select((F.col("id") % 4).alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("grade"))
    preferences.write_preference_files(rows.repartition(8), str(tmp_path / "p"))
    assert [len(list(user.glob("*.csv"))) for user in (tmp_path / "p").glob("user_id=*")] == [1, 1, 1, 1]


def test_many_preference_files_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(80).select(F.col("id").alias("user_id"), F.col("id").alias("movie_id"), F.lit(3.0).alias("grade"))
    preferences.write_preference_files(rows, str(tmp_path / "p"))
    assert not list((tmp_path / "p").glob("user_id=*/.*.crc"))
    context, group = spark.sparkContext, "listing preference files"
    context.setJobGroup(group, group)
    try:
        read = preferences.read_preference_files(spark, str(tmp_path / "p"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    assert read.count() == 80


def test_preference_files_are_replaced_in_any_overwrite_mode(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for user in (1, 2):
            preferences.write_preference_files(spark.createDataFrame([(user, 5, 3.0)], "user_id long, movie_id long, grade double"), str(tmp_path / "p"))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.user_id for r in preferences.read_preference_files(spark, str(tmp_path / "p")).collect()] == [2]


def test_fitted_models_leave_nothing_cached(spark, small_dir):
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = cached()
    sweep = model_jobs.rank_sweep(spark, small_dir, ranks=(2, 3))
    assert cached() <= before
    assert sweep.count() == 2

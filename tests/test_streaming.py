"""Streaming jobs fed in several arrivals, with a stop after each, end where the batch jobs are."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.plans import catalog_jobs, grading_jobs, rating_jobs
from reelrank.session import table_path
from reelrank.streaming import changelog
from reelrank.streaming import jobs as sj
from tests.oracle import assert_same

N_ARRIVALS = 3


def _arrivals(spark, data_dir, name, order_col):
    """Split a table into N files by a column's range and publish them one by one.

    ``order_col`` with a leading '-' sends the highest values first, so late
    arrivals carry earlier lines or answers than the ones before them.
    """
    src = tempfile.mkdtemp(prefix=f"arrive-{name}-")
    stage = tempfile.mkdtemp(prefix=f"stage-{name}-")
    df = spark.read.parquet(table_path(data_dir, name))
    order = F.desc(order_col[1:]) if order_col.startswith("-") else F.asc(order_col)
    bucketed = df.withColumn("_b", F.ntile(N_ARRIVALS).over(Window.orderBy(order)))
    chunks = []
    for b in range(1, N_ARRIVALS + 1):
        path = os.path.join(stage, f"part{b}")
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path)
        chunks.append(path)

    def publish(i):
        part = [f for f in os.listdir(chunks[i]) if f.endswith(".parquet")][0]
        os.rename(os.path.join(chunks[i], part), os.path.join(src, f"arrival-{i}.parquet"))

    return src, publish


def _same(got, want):
    cols = want.columns
    g = sorted(tuple(r) for r in got.select(*cols).collect())
    w = sorted(tuple(r) for r in want.collect())
    assert g == w


@pytest.mark.parametrize(
    "job,table,order_col,reference",
    [
        (sj.stream_ingest_ratings, "rating_lines", "line_no",
         lambda s, d: catalog_jobs.ratings_scan(s, d).where("error IS NULL").drop("error")),
        (sj.stream_catalog_updates, "movie_lines", "-line_no", catalog_jobs.catalog_scan),
        (sj.stream_movie_support, "ratings", "loaded_at", lambda s, d: rating_jobs.movie_support(s, d).drop("n_users")),
        (sj.stream_movie_means, "ratings", "loaded_at", rating_jobs.movie_means),
        (sj.stream_grading_quota, "grade_answers", "-seq", grading_jobs.first_grades),
    ],
    ids=["ingest_ratings", "catalog_updates", "movie_support", "movie_means", "grading_quota"],
)
def test_stream_resumes_and_matches_batch(spark, small_dir, job, table, order_col, reference):
    src, publish = _arrivals(spark, small_dir, table, order_col)
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i in range(N_ARRIVALS):
        publish(i)
        got = job(spark, small_dir, source=src, out_dir=out)
    _same(got, reference(spark, small_dir))
    again = job(spark, small_dir, source=src, out_dir=out)
    _same(again, reference(spark, small_dir))


def test_daily_counts_split_on_and_late(spark, small_dir):
    src, publish = _arrivals(spark, small_dir, "ratings", "loaded_at")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i in range(N_ARRIVALS):
        publish(i)
        got = sj.stream_daily_ratings(spark, small_dir, source=src, out_dir=out)
    r = spark.read.parquet(table_path(small_dir, "ratings")).where("rated_at IS NOT NULL")
    close = F.timestamp_add("HOUR", F.lit(72), F.to_date("rated_at").cast("timestamp_ntz"))
    want = r.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count_if(F.col("loaded_at") <= close).alias("n_rows"),
        F.count_if(F.col("loaded_at") > close).alias("n_late"),
        F.avg(F.when(F.col("loaded_at") <= close, F.col("rating"))).alias("mean_rating"),
    )
    g = {r["day"]: (r["n_rows"], r["n_late"], None if r["mean_rating"] is None else round(r["mean_rating"], 9)) for r in got.collect()}
    w = {r["day"]: (r["n_rows"], r["n_late"], None if r["mean_rating"] is None else round(r["mean_rating"], 9)) for r in want.collect()}
    assert g == w
    assert sum(v[1] for v in w.values()) > 0


def _rated(*rows):
    return [(1, 1, 4.0, datetime.fromisoformat(rated), datetime.fromisoformat(loaded)) for rated, loaded in rows]


def test_closed_days_leave_the_state_and_late_rows_still_count(spark):
    arrivals = [
        _rated(("2024-01-01 10:00", "2024-01-01 11:00"), ("2024-01-02 10:00", "2024-01-02 11:00")),
        _rated(("2024-01-01 12:00", "2024-01-04 00:00"), ("2024-01-03 12:00", "2024-01-04 00:00")),
        _rated(("2024-01-06 12:00", "2024-01-06 13:00")),
        _rated(("2024-01-01 13:00", "2024-01-06 14:00"), ("2024-01-02 13:00", "2024-01-02 14:00")),
    ]
    src, out = tempfile.mkdtemp(prefix="arrive-days-"), tempfile.mkdtemp(prefix="stream-out-")
    open_days = []
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, sj.RATINGS_SCHEMA).coalesce(1).write.parquet(f"{src}/arrival-{i}")
        got = sj.stream_daily_ratings(spark, "", source=f"{src}/arrival-*", out_dir=out)
        held = spark.read.parquet(f"{out}/open/batch_id={i}").where("day IS NOT NULL")
        open_days.append(sorted(str(r.day) for r in held.collect()))
    assert open_days == [["2024-01-01", "2024-01-02"], ["2024-01-01", "2024-01-02", "2024-01-03"], ["2024-01-06"], ["2024-01-06"]]
    # The last row of 2 January was loaded in time and delivered after the day had closed.
    assert sorted((str(r.day), r.n_rows, r.n_late) for r in got.collect()) == [
        ("2024-01-01", 2, 1), ("2024-01-02", 2, 0), ("2024-01-03", 1, 0), ("2024-01-06", 1, 0)]


def test_snapshots_replace_batches_and_unfinished_ones_do_not_count(spark):
    path = f"{tempfile.mkdtemp(prefix='keyed-')}/table"
    schema, latest = "id INT, value STRING", changelog.latest_of("id")
    read = lambda every: sorted(map(tuple, changelog.read_merged(spark, path, latest, schema, every).collect()))
    assert read(2) == []
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c"), (3, "d")], [(1, "e")]]
    for n, rows in enumerate(batches):
        changelog.write_batch(spark.createDataFrame(rows, schema), n, path)
        if n == 1:
            assert read(2) == [(1, "a"), (2, "b")]
    want = [(1, "e"), (2, "b"), (3, "c"), (3, "d")]
    assert read(9) == want
    assert [os.path.basename(f).split("-")[0] for f in os.listdir(f"{path}-snapshots")] == ["upto=1"]
    # A stop halfway leaves a folder without Spark's mark; readers take the one before.
    os.makedirs(f"{path}-snapshots/upto=3")
    assert read(9) == want
    files = [f.split("/batch_id=")[1][0] for f in changelog.read_all(spark, path, schema).inputFiles() if "/batch_id=" in f]
    assert set(files) == {"2", "3"}
    assert read(2) == want and read(9) == want
    assert not any("/batch_id=" in f for f in changelog.read_all(spark, path, schema).inputFiles())


@pytest.mark.parametrize(
    "job,sql",
    [
        (sj.stream_ingest_ratings, sj.STREAM_INGEST_RATINGS_SQL),
        (sj.stream_catalog_updates, sj.STREAM_CATALOG_UPDATES_SQL),
        (sj.stream_movie_support, sj.STREAM_MOVIE_SUPPORT_SQL),
        (sj.stream_movie_means, sj.STREAM_MOVIE_MEANS_SQL),
        (sj.stream_grading_quota, sj.STREAM_GRADING_QUOTA_SQL),
        (sj.stream_daily_ratings, sj.STREAM_DAILY_RATINGS_SQL),
    ],
    ids=["ingest_ratings", "catalog_updates", "movie_support", "movie_means", "grading_quota", "daily_ratings"],
)
def test_final_tables_match_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir, out_dir=tempfile.mkdtemp(prefix="stream-out-")), odd_dir, sql) >= 0

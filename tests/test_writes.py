"""Jobs that write tables: quarantines, repeatable merges, overwrite on rerun, file layout."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from reelrank.operators.merge import merge_upload
from reelrank.plans import catalog_jobs, common, grading_jobs
from reelrank.sources.uploads import good_upload_rows, parse_rating_lines


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_catalog_accounts_for_every_line(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-catalog-")
    catalog = catalog_jobs.ingest_catalog(spark, odd_dir, out_dir=out)
    first_rows = _bag(catalog)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    n_lines = common.movie_lines(spark, odd_dir).count()
    assert catalog.agg(F.sum("n_lines")).first()[0] + quarantine.count() == n_lines
    assert quarantine.where("error IS NULL OR line IS NULL").count() == 0
    assert set(r.error for r in quarantine.select("error").distinct().collect()) <= {"bad_id", "bad_title"}
    # A rerun replaces the tables; rows read before it stay what they were.
    again = catalog_jobs.ingest_catalog(spark, odd_dir, out_dir=out)
    assert _bag(again) == first_rows


def test_upload_merge_is_repeatable(spark, odd_dir):
    ratings = common.ratings(spark, odd_dir)
    good = good_upload_rows(parse_rating_lines(common.rating_lines(spark, odd_dir)))
    once = merge_upload(ratings, good)
    twice = merge_upload(once, good)
    assert _bag(twice) == _bag(once)
    pairs = good.select("user_id", "movie_id").distinct()
    per_pair = once.join(pairs, ["user_id", "movie_id"], "left_semi").groupBy("user_id", "movie_id").count()
    assert per_pair.where("count <> 1").count() == 0
    untouched = ratings.join(pairs, ["user_id", "movie_id"], "left_anti").count()
    assert once.count() == untouched + pairs.count()


def test_ingest_upload_quarantines_bad_lines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-upload-")
    catalog_jobs.ingest_rating_upload(spark, odd_dir, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    parsed = parse_rating_lines(common.rating_lines(spark, odd_dir))
    assert quarantine.count() == parsed.where("error IS NOT NULL").count()
    assert quarantine.where("line IS NULL").count() == 0


def test_collect_preferences_files(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="collect-prefs-")
    first = _bag(grading_jobs.collect_preferences(spark, odd_dir, out_dir=out))
    kept = grading_jobs.first_grades(spark, odd_dir)
    # Each user's folder holds headerless MOVIE_ID<TAB>GRADE lines in seq order.
    expected = {}
    for r in kept.orderBy("user_id", "position").collect():
        expected.setdefault(r.user_id, []).append(f"{r.movie_id}\t{r.grade}")
    for user, lines in expected.items():
        files = sorted(glob.glob(os.path.join(out, f"user_id={user}", "part-*")))
        got = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8")]
        assert got == lines, user
    assert len(glob.glob(os.path.join(out, "user_id=*"))) == len(expected)
    second = grading_jobs.collect_preferences(spark, odd_dir, out_dir=out)
    assert _bag(second) == first
    assert second.count() == kept.count()


def test_preferences_sink_round_trip_and_overwrite(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="prefs-sink-")
    a = _bag(grading_jobs.preferences_sink(spark, odd_dir, out_dir=out))
    b = _bag(grading_jobs.preferences_sink(spark, odd_dir, out_dir=out))
    want = common.preferences(spark, odd_dir).where("grade IS NOT NULL").select("user_id", "movie_id", "grade")
    assert a == _bag(want) == b
    sample = glob.glob(os.path.join(out, "user_id=*", "part-*"))[0]
    first_line = open(sample, encoding="utf-8").readline().rstrip("\n")
    movie, grade = first_line.split("\t")
    assert movie.isdigit() and float(grade) == float(grade)

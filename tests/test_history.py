from datetime import datetime, timedelta

from pyspark.sql import functions as F

from reelrank.operators.history import rating_history, ratings_at
from reelrank.operators.quality import latest_ratings
from reelrank.plans import common

DAY = datetime(2024, 1, 1)
SCHEMA = "user_id long, movie_id long, rating double, rated_at timestamp_ntz, loaded_at timestamp_ntz"


def day(n):
    return None if n is None else DAY + timedelta(days=n)


def test_periods_of_one_pair(spark):
    rows = [(3.0, 1, 2), (3.0, 1, 2), (None, 9, 9), (4.0, 5, 6), (2.0, 3, 7), (4.0, 5, 8), (1.0, 5, 8), (5.0, None, 1), (4.5, 5, 10), (1.0, 20, None)]
    table = spark.createDataFrame([(1, 1, r, day(a), day(b)) for r, a, b in rows], SCHEMA)
    got = rating_history(table).orderBy("valid_from").collect()
    # The late row of day 7 never counts, and the copy of day 8 only confirms what holds.
    want = [(5.0, None, 1, 2), (3.0, 1, 2, 6), (4.0, 5, 6, 10), (4.5, 5, 10, None)]
    assert [tuple(r) for r in got] == [(1, 1, r, day(a), day(b), day(c)) for r, a, b, c in want]
    assert rating_history(table.limit(0)).count() == 0


def test_a_past_moment_is_rebuilt_as_it_was(spark, small_dir):
    ratings = common.ratings(spark, small_dir)
    history = rating_history(ratings).persist()
    moments = ratings.select(F.percentile_approx("loaded_at", [0.2, 0.7, 1.0]).alias("moments")).first().moments
    for moment in moments:
        then = latest_ratings(ratings.where(F.col("loaded_at") <= F.lit(moment))).select("user_id", "movie_id", "rating", "rated_at")
        now = ratings_at(history, F.lit(moment))
        assert now.count() == then.count() > 0
        assert now.exceptAll(then).count() == 0
    history.unpersist()

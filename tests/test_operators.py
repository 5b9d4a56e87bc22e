"""Operators on small hand-built tables, including malformed and repeated rows."""

import math

import pytest

from reelrank.operators import baseline, grades, support
from reelrank.sources.catalog import catalog_titles, extract_catalog
from reelrank.sources.uploads import parse_rating_lines


def test_catalog_lines(spark):
    # Made-up catalog lines covering quoting, doubled quotes, bad ids and bad titles.
    lines = [
        (1, "1,Plain (2001),A"),
        (2, '2,"Harbor, The (1999)",A'),
        (3, '3,"Say ""Hi"" (2003)",A'),
        (4, '4,"One, ""Two"" (2004)",A'),
        (5, '5,"Last, The (2005)",'),
        (6, "6,Bad, Unquoted (2006),A"),
        (7, ",No Id,A"),
        (8, "movieId,title,genres"),
        (9, "x12,Prefixed (2000),A"),
        (10, ""),
        (11, "11,Windows line (2011),A\r"),
        (12, "12,No genres (2012)"),
        (13, '13,"Open quote (2013),A'),
        (14, '14,"Closed early"x,A'),
        (15, "15,,A"),
        (16, '16,  Spaced "quote" (2016) ,A'),
        (17, "17"),
        (18, '18,"Ünïcode, ok (2018)",A'),
    ]
    df = spark.createDataFrame(lines, "line_no BIGINT, line STRING")
    got = {r.line_no: (r.movie_id, r.title, r.error) for r in extract_catalog(df).collect()}
    assert got[1] == (1, "Plain (2001)", None)
    assert got[2] == (2, "Harbor, The (1999)", None)
    assert got[3] == (3, 'Say "Hi" (2003)', None)
    assert got[4] == (4, 'One, "Two" (2004)', None)
    assert got[5] == (5, "Last, The (2005)", None)
    assert got[6] == (6, None, "bad_title")
    assert got[7] == (None, None, "bad_id")
    assert got[8] == (None, None, "bad_id")
    assert got[9] == (None, None, "bad_id")
    assert got[10] == (None, None, "bad_id")
    assert got[11] == (11, "Windows line (2011)", None)
    assert got[12] == (12, "No genres (2012)", None)
    assert got[13] == (13, None, "bad_title")
    assert got[14] == (14, None, "bad_title")
    assert got[15] == (15, "", None)
    assert got[16] == (16, '  Spaced "quote" (2016) ', None)
    assert got[17] == (17, None, "bad_title")
    assert got[18] == (18, "Ünïcode, ok (2018)", None)


def test_catalog_keeps_last_good_listing(spark):
    lines = [(1, "5,First,A"), (2, "5,Second,A"), (3, "5,Bad, title, here,A"), (4, "6,Only,A")]
    df = spark.createDataFrame(lines, "line_no BIGINT, line STRING")
    got = {r.movie_id: (r.title, r.n_lines) for r in catalog_titles(extract_catalog(df)).collect()}
    assert got == {5: ("Second", 2), 6: ("Only", 1)}


def test_rating_lines(spark):
    # Made-up upload lines: short lines, bad ids, padded and empty ratings, extra fields.
    lines = [
        (1, "1,2,3.5,99"),
        (2, "1,3,4"),
        (3, "1,4,2,9,extra"),
        (4, "x,1,1,1"),
        (5, "1,5"),
        (6, ""),
        (7, "userId,movieId,rating,timestamp"),
        (8, "7,8,4.0 ,1735394694"),
        (9, "7,9,,1735394694"),
        (10, "-3,9,2.5e0,abc"),
        (11, "7,99999999999999999999,3,1"),
        (12, "7,10,.5,1"),
        (13, "7,11, 4 ,"),
    ]
    df = spark.createDataFrame(lines, "line_no BIGINT, line STRING")
    got = {r.line_no: r for r in parse_rating_lines(df).collect()}
    assert (got[1].user_id, got[1].movie_id, got[1].rating, got[1].error) == (1, 2, 3.5, None)
    assert got[1].rated_at.isoformat() == "1970-01-01T00:01:39"
    assert (got[2].rating, got[2].rated_at, got[2].error) == (4.0, None, None)
    assert (got[3].rating, got[3].error) == (2.0, None)
    assert got[4].error == "bad_user_id" and got[4].user_id is None and got[4].rating is None
    assert got[5].error == "too_few_fields"
    assert got[6].error == "too_few_fields"
    assert got[7].error == "bad_user_id"
    assert (got[8].rating, got[8].error) == (4.0, None)
    assert got[8].rated_at.isoformat() == "2024-12-28T14:04:54"
    assert got[9].error == "bad_rating"
    assert (got[10].user_id, got[10].rating, got[10].rated_at, got[10].error) == (-3, 2.5, None, None)
    assert got[11].error == "bad_movie_id"
    assert got[12].error == "bad_rating"
    assert (got[13].rating, got[13].error) == (4.0, None)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")


def test_support_threshold_counts_rows_not_users(spark):
    rows = [(u, 1, 3.0) for u in range(49)] + [(u, 2, 3.0) for u in range(50)] + [(u, 3, 3.0) for u in range(51)]
    rows += [(7, 4, 4.0)] * 50 + [(8, 5, None)] * 60
    kept = support.drop_rare_movies(_ratings(spark, rows), 50)
    assert kept.count() == 151
    assert sorted(r.movie_id for r in kept.select("movie_id").distinct().collect()) == [2, 3, 4]
    rare = {r.movie_id: r.n_ratings for r in support.rare_movies(_ratings(spark, rows), 50).collect()}
    assert rare == {1: 49}


def test_grades_by_hand(spark):
    # Made-up questionnaire answers in answer order, with junk and repeated deliveries.
    answers = ["4", "0", "abc", "7", "0.5", "NaN", "-1", "5", "3", " 2.5 ", "Infinity", "2,5", "４", None, "1e0", "0.0", ".5", ""]
    rows = [(100 + i, 1, i + 1, 10 + i, a) for i, a in enumerate(answers)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "answer_id BIGINT, user_id BIGINT, seq BIGINT, movie_id BIGINT, answer STRING")
    classified = grades.classify_answers(grades.distinct_answers(df))
    status = {r.answer_id - 100: (r.status, r.grade) for r in classified.collect()}
    assert len(status) == len(answers)
    want = {
        0: ("accepted", 4.0), 1: ("skipped", None), 2: ("invalid", None), 3: ("invalid", None),
        4: ("accepted", 0.5), 5: ("invalid", None), 6: ("invalid", None), 7: ("accepted", 5.0),
        8: ("accepted", 3.0), 9: ("accepted", 2.5), 10: ("invalid", None), 11: ("invalid", None),
        12: ("invalid", None), 13: ("invalid", None), 14: ("accepted", 1.0), 15: ("skipped", None),
        16: ("accepted", 0.5), 17: ("invalid", None),
    }
    assert status == want
    first3 = grades.first_grades(classified, quota=3).orderBy("position").collect()
    assert [r.grade for r in first3] == [4.0, 0.5, 5.0]
    assert [r.position for r in first3] == [1, 2, 3]


def test_movie_means_weigh_copies(spark):
    rows = [(1, 1, 4.0), (1, 1, 4.0), (2, 1, 1.0)]
    got = baseline.movie_means(_ratings(spark, rows)).first()
    assert (got.mean_rating, got.n_ratings) == (3.0, 3)


def test_bias_baseline_by_hand(spark):
    train = _ratings(spark, [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 3.0), (2, 20, 1.0)])
    means = baseline.movie_means(train)
    offsets = {r.user_id: r.offset for r in baseline.user_offsets(train, means, damping=2.0).collect()}
    # movie means are 4 and 2; user 1 sits +1 on both rows, user 2 sits -1: sums +/-2 over 2 + 2
    assert offsets == {1: 0.5, 2: -0.5}
    test = _ratings(spark, [(1, 10, 4.0), (3, 20, 2.0), (2, 30, 1.0)])
    got = {
        (r.user_id, r.movie_id): r.prediction
        for r in baseline.bias_predictions(test, means, baseline.user_offsets(train, means, 2.0)).collect()
    }
    # a user without training rows gets the movie mean; an unseen movie stays unscored
    assert got == {(1, 10): 4.5, (3, 20): 2.0, (2, 30): None}

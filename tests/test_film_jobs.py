import pytest
from pyspark.sql import functions as F

from reelrank.operators import films
from reelrank.plans import film_jobs as f
from reelrank.sources import catalog, textfiles
from tests.oracle import assert_same

CASES = [
    (f.genre_report, f.GENRE_REPORT_SQL),
    (f.merge_duplicate_movies, f.MERGE_DUPLICATE_MOVIES_SQL),
    (f.refresh_grading_list, f.REFRESH_GRADING_LIST_SQL),
    (f.import_text_dataset, f.IMPORT_TEXT_DATASET_SQL),
]


@pytest.mark.parametrize("tables", ["odd_dir", "sf_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def test_genres_of_quoted_repeated_and_missing_fields(spark):
    lines = ['1,"A, ""B""",Drama|Drama||War\r', "2,Plain", "3,,Comedy", '4,"x",a,b|c', "1,Late,War"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no INT, line STRING")
    genres = lambda df: {r.movie_id: r.genres for r in catalog.catalog_genres(catalog.extract_catalog(df, keep_line=True)).collect()}
    assert genres(rows) == {1: ["War"], 2: [catalog.NO_GENRES], 3: ["Comedy"], 4: ["a,b", "c"]}
    assert genres(rows.where("line_no = 0")) == {1: ["Drama", "War"]}


def test_films_merge_by_title_and_ratings_follow(spark, tmp_path):
    titles = spark.createDataFrame([(1, "Big  Film "), (2, "big film"), (3, " "), (4, ""), (5, "Other")], "movie_id LONG, title STRING")
    ratings = spark.createDataFrame([(7, 2, 3.0), (8, 2, 4.0), (7, 1, 5.0), (7, 3, None), (7, 99, 1.0)], "user_id LONG, movie_id LONG, rating DOUBLE")
    found = films.same_films(titles, ratings)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3), (2, 2, 2, 3), (3, 3, 0, 0), (4, 4, 0, 0), (5, 5, 0, 0)]
    moved = films.with_main_ids(ratings, found)
    assert moved.columns == ratings.columns
    assert sorted(r.movie_id for r in moved.collect()) == [2, 2, 2, 3, 99]


def test_a_renewed_grading_list_needs_no_more_changes(spark, sf_dir, tmp_path):
    changes = f.refresh_grading_list(spark, sf_dir, str(tmp_path))
    renewed = spark.read.parquet(f"{tmp_path}/grading_list")
    assert renewed.count() == renewed.select("movie_id").distinct().count() <= changes.where("action <> 'add'").count()
    support = f.support.movie_support(f.common.ratings(spark, sf_dir))
    again = films.list_changes(renewed, support, f.common.catalog(spark, sf_dir))
    assert again.where(F.col("action") != "keep").count() == 0


def test_text_lines_end_at_any_line_break(spark, tmp_path):
    line = lambda *texts: spark.createDataFrame([(t,) for t in texts], "line STRING")
    listed = spark.createDataFrame([(5, "Five"), (6, None), (7, "")], "movie_id LONG, title STRING")
    textfiles.write_text_dataset(str(tmp_path), line("1,2,3.5\r", "1,2\n\nx,2,3"), line("9,Nine,War"), listed)
    got = sorted(map(tuple, textfiles.read_text_dataset(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([
        ("ratings", 1, 2, 3.5, None, None),
        ("ratings", None, None, None, None, "too_few_fields"),
        ("ratings", None, None, None, None, "too_few_fields"),
        ("ratings", None, None, None, None, "bad_user_id"),
        ("catalog", None, 9, None, "Nine", None),
        ("grading_list", None, 5, None, "Five", None),
        ("grading_list", None, 6, None, None, "bad_title"),
        ("grading_list", None, 7, None, "", None),
    ], key=str)

"""Jobs that keep the catalog and the grading list fit for use: genres, films under several ids, renewal, raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import films, support
from reelrank.plans import common
from reelrank.plans.catalog_jobs import UPLOAD_SQL
from reelrank.plans.common import CATALOG_SQL
from reelrank.session import source_key, work_path
from reelrank.sources import catalog, textfiles


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies, their rating rows and mean rating per genre; a movie counts fully in each of its genres."""
    genres = catalog.catalog_genres(common.extracted_catalog(spark, data_dir, keep_line=True))
    return films.genre_report(genres, common.ratings(spark, data_dir))


GENRE_REPORT_SQL = f"""WITH {CATALOG_SQL},
shown AS (SELECT movie_id, max(line_no) AS line_no, max_by(title, line_no) AS title
          FROM extracted WHERE error IS NULL GROUP BY movie_id),
fields AS (
  SELECT movie_id, CASE WHEN starts_with(rest, '"') THEN substr(rest, length(replace(title, '"', '""')) + 4)
                        ELSE substr(rest, length(title) + 2) END AS genres
  FROM shown JOIN cat_parts USING (line_no)),
named AS (SELECT movie_id, list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS names FROM fields),
movie_genres AS (
  SELECT movie_id, unnest(CASE WHEN len(names) = 0 THEN ['(no genres listed)'] ELSE names END) AS genre FROM named),
sums AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, count(*) AS n_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM movie_genres LEFT JOIN sums USING (movie_id) GROUP BY genre"""


def merge_duplicate_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find films listed under several ids and pool their ratings under the id rated most.

    Writes ``films`` (the returned table) and ``ratings``, in which every movie id
    is replaced by the main id of its film, below ``out_dir``.
    """
    out = out_dir or work_path(spark, "merge_duplicate_movies", source_key(data_dir))
    ratings = common.ratings(spark, data_dir)
    films.same_films(common.catalog(spark, data_dir), ratings).write.mode("overwrite").parquet(f"{out}/films")
    found = spark.read.parquet(f"{out}/films")
    films.with_main_ids(ratings, found).write.mode("overwrite").parquet(f"{out}/ratings")
    return found


MERGE_DUPLICATE_MOVIES_SQL = f"""WITH {CATALOG_SQL},
counts AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
named AS (
  SELECT movie_id, coalesce(n, 0) AS n_ratings,
         lower(trim(regexp_replace(title, '[ \\t\\n\\r\\x0B\\f]+', ' ', 'g'), ' ')) AS name
  FROM catalog LEFT JOIN counts USING (movie_id)),
keyed AS (SELECT *, CASE WHEN name = '' THEN 'id ' || movie_id ELSE 'film ' || name END AS film FROM named)
SELECT movie_id, first_value(movie_id) OVER (PARTITION BY film ORDER BY n_ratings DESC, movie_id) AS main_id,
       n_ratings, CAST(sum(n_ratings) OVER (PARTITION BY film) AS BIGINT) AS film_ratings
FROM keyed"""


def refresh_grading_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace listed movies that the model never sees, or that have no title, by the most widely rated others.

    Writes ``changes`` (the returned table) and ``grading_list``, the new list, below ``out_dir``.
    """
    out = out_dir or work_path(spark, "refresh_grading_list", source_key(data_dir))
    changes = films.list_changes(
        common.grading_list(spark, data_dir), support.movie_support(common.ratings(spark, data_dir)), common.catalog(spark, data_dir)
    )
    changes.write.mode("overwrite").parquet(f"{out}/changes")
    written = spark.read.parquet(f"{out}/changes")
    written.where(F.col("action") != "drop").select("movie_id", "title").write.mode("overwrite").parquet(f"{out}/grading_list")
    return written


REFRESH_GRADING_LIST_SQL = f"""WITH {CATALOG_SQL},
counts AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
usable AS (SELECT movie_id, n_users FROM counts JOIN catalog USING (movie_id) WHERE n >= 50),
listed AS (SELECT DISTINCT movie_id FROM grading_list),
judged AS (SELECT movie_id, CASE WHEN movie_id IN (SELECT movie_id FROM usable) THEN 'keep' ELSE 'drop' END AS action FROM listed),
others AS (SELECT movie_id, row_number() OVER (ORDER BY n_users DESC, movie_id) AS place
           FROM usable WHERE movie_id NOT IN (SELECT movie_id FROM listed)),
changes AS (
  SELECT * FROM judged
  UNION ALL
  SELECT movie_id, 'add' FROM others WHERE place <= (SELECT count(*) FROM judged WHERE action = 'drop'))
SELECT movie_id, action, title, coalesce(n_users, 0) AS n_users
FROM changes LEFT JOIN catalog USING (movie_id) LEFT JOIN counts USING (movie_id)"""


def import_text_dataset(spark: SparkSession, data_dir: str, text_dir: str | None = None) -> DataFrame:
    """Export ratings, catalog and grading list as text files below ``text_dir``, then load them typed and labelled."""
    out = text_dir or work_path(spark, "import_text_dataset", source_key(data_dir))
    textfiles.write_text_dataset(
        out, common.rating_lines(spark, data_dir), common.movie_lines(spark, data_dir), common.grading_list(spark, data_dir)
    )
    return textfiles.read_text_dataset(spark, out)


def _lines_sql(entries: str) -> str:
    """Lines of a text file that holds the given entries (``entry``), each followed by a line feed."""
    return f"""SELECT row_number() OVER () AS line_no, line FROM (
    SELECT unnest(string_split_regex(regexp_replace(entry || chr(10), '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) AS line FROM ({entries}))"""


IMPORT_TEXT_DATASET_SQL = f"""WITH
rating_lines AS ({_lines_sql("SELECT line AS entry FROM main.rating_lines")}),
movie_lines AS ({_lines_sql("SELECT line AS entry FROM main.movie_lines")}),
list_lines AS ({_lines_sql("SELECT CAST(movie_id AS VARCHAR) || coalesce(chr(9) || title, '') AS entry FROM main.grading_list")}),
{UPLOAD_SQL},
{CATALOG_SQL},
list_fields AS (SELECT string_split(line, chr(9)) AS a FROM list_lines),
list_typed AS (SELECT CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS movie_id, a[2] AS title FROM list_fields)
SELECT 'ratings' AS file, user_id, movie_id, rating, CAST(NULL AS VARCHAR) AS title, error FROM parsed
UNION ALL
SELECT 'catalog', NULL, movie_id, NULL, title, error FROM extracted
UNION ALL
SELECT 'grading_list', NULL, movie_id, NULL, CASE WHEN movie_id IS NOT NULL THEN title END,
       CASE WHEN movie_id IS NULL THEN 'bad_movie_id' WHEN title IS NULL THEN 'bad_title' END
FROM list_typed"""

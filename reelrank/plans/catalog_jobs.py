"""Jobs over the raw catalog lines and the uploaded rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import merge, quality
from reelrank.plans import common
from reelrank.plans.common import CATALOG_SQL
from reelrank.session import source_key, work_path
from reelrank.sources.catalog import catalog_quarantine, catalog_titles, good_lines
from reelrank.sources.uploads import good_upload_rows, parse_rating_lines, upload_quarantine


def catalog_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie id and title of every catalog line, or the reason it cannot be read."""
    return common.extracted_catalog(spark, data_dir)


CATALOG_EXTRACTION_SQL = f"WITH {CATALOG_SQL} SELECT line_no, movie_id, title, error FROM extracted"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as one title per movie id: the title of its last good line."""
    return common.catalog(spark, data_dir)


CATALOG_SCAN_SQL = f"WITH {CATALOG_SQL} SELECT movie_id, title FROM catalog"


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines that parse ('ok') and that fail, by reason."""
    return quality.outcome_counts(common.extracted_catalog(spark, data_dir))


CATALOG_QUALITY_REPORT_SQL = f"""WITH {CATALOG_SQL}
SELECT coalesce(error, 'ok') AS outcome, count(*) AS n_lines FROM extracted GROUP BY 1"""


def conflicting_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids listed on two or more good lines, with the first and last titles given."""
    return quality.conflicting_catalog_ids(good_lines(common.extracted_catalog(spark, data_dir)))


CONFLICTING_CATALOG_IDS_SQL = f"""WITH {CATALOG_SQL}
SELECT movie_id, count(*) AS n_lines, count(DISTINCT title) AS n_titles,
       min_by(title, line_no) AS first_title, max_by(title, line_no) AS last_title
FROM extracted WHERE error IS NULL GROUP BY movie_id HAVING count(*) >= 2"""


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog lines into a clean catalog table and a quarantine of bad lines.

    Writes ``catalog`` (movie_id, title, n_lines) and ``quarantine`` (line_no,
    line, error) below ``out_dir``, replacing earlier output, and returns the
    catalog as written. The lines are parsed once: the parse is persisted and
    both tables are cut from it.
    """
    out = out_dir or work_path(spark, "ingest_catalog", source_key(data_dir))
    parsed = common.extracted_catalog(spark, data_dir, keep_line=True).persist()
    try:
        catalog_quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        catalog_titles(parsed).write.mode("overwrite").parquet(f"{out}/catalog")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/catalog").select("movie_id", "title", "n_lines")


INGEST_CATALOG_SQL = f"WITH {CATALOG_SQL} SELECT movie_id, title, n_lines FROM catalog"


def ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of every uploaded line, or the first check the line fails."""
    return parse_rating_lines(common.rating_lines(spark, data_dir))


UPLOAD_SQL = """upload_fields AS (
  SELECT line_no, string_split(line, ',') AS a FROM rating_lines),
upload_typed AS (
  SELECT line_no, len(a) AS n,
         CASE WHEN regexp_full_match(a[1], '-?[0-9]+') THEN TRY_CAST(a[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(a[2], '-?[0-9]+') THEN TRY_CAST(a[2] AS BIGINT) END AS m,
         CASE WHEN regexp_full_match(trim(a[3], ' '), '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(a[3], ' ') AS DOUBLE) END AS r,
         CASE WHEN regexp_full_match(a[4], '[0-9]+') AND TRY_CAST(a[4] AS BIGINT) <= 9223372036854
              THEN make_timestamp(TRY_CAST(a[4] AS BIGINT) * 1000000) END AS rated_at
  FROM upload_fields),
upload AS (
  SELECT line_no, rated_at,
         CASE WHEN n < 3 THEN 'too_few_fields' WHEN u IS NULL THEN 'bad_user_id'
              WHEN m IS NULL THEN 'bad_movie_id' WHEN r IS NULL THEN 'bad_rating' END AS error, u, m, r
  FROM upload_typed),
parsed AS (
  SELECT line_no, CASE WHEN error IS NULL THEN u END AS user_id, CASE WHEN error IS NULL THEN m END AS movie_id,
         CASE WHEN error IS NULL THEN r END AS rating, rated_at, error
  FROM upload)"""

RATINGS_SCAN_SQL = f"WITH {UPLOAD_SQL} SELECT line_no, user_id, movie_id, rating, rated_at, error FROM parsed"


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines that parse ('ok') and that fail, by reason."""
    return quality.outcome_counts(parse_rating_lines(common.rating_lines(spark, data_dir)))


UPLOAD_QUALITY_REPORT_SQL = f"""WITH {UPLOAD_SQL}
SELECT coalesce(error, 'ok') AS outcome, count(*) AS n_lines FROM parsed GROUP BY 1"""


def ingest_rating_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate an upload and merge it into the ratings: the newest uploaded value wins per pair.

    Bad lines go to ``quarantine`` below ``out_dir``; the merged table is
    written to ``ratings`` there and returned as written. Every rating row of a
    pair the upload does not touch is kept as it was.
    """
    out = out_dir or work_path(spark, "ingest_rating_upload", source_key(data_dir))
    parsed = parse_rating_lines(common.rating_lines(spark, data_dir), keep_line=True).persist()
    try:
        upload_quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        merged = merge.merge_upload(common.ratings(spark, data_dir), good_upload_rows(parsed))
        merged.write.mode("overwrite").parquet(f"{out}/ratings")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/ratings").select("user_id", "movie_id", "rating", "rated_at")


INGEST_RATING_UPLOAD_SQL = f"""WITH {UPLOAD_SQL},
good AS (SELECT * FROM parsed WHERE error IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC, line_no ASC) AS rn
  FROM good)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.user_id = r.user_id AND g.movie_id = r.movie_id)
UNION ALL
SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rn = 1"""

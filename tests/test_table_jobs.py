import pytest

from reelrank.plans import catalog_jobs as c
from reelrank.plans import grading_jobs as g
from reelrank.plans import quality_jobs as q
from tests.oracle import assert_same

CASES = [
    (c.catalog_extraction, c.CATALOG_EXTRACTION_SQL),
    (c.catalog_scan, c.CATALOG_SCAN_SQL),
    (c.catalog_quality_report, c.CATALOG_QUALITY_REPORT_SQL),
    (c.conflicting_catalog_ids, c.CONFLICTING_CATALOG_IDS_SQL),
    (c.ingest_catalog, c.INGEST_CATALOG_SQL),
    (c.ratings_scan, c.RATINGS_SCAN_SQL),
    (c.upload_quality_report, c.UPLOAD_QUALITY_REPORT_SQL),
    (c.ingest_rating_upload, c.INGEST_RATING_UPLOAD_SQL),
    (q.rating_quality_report, q.RATING_QUALITY_REPORT_SQL),
    (q.duplicate_rating_pairs, q.DUPLICATE_RATING_PAIRS_SQL),
    (q.latest_ratings, q.LATEST_RATINGS_SQL),
    (q.orphan_ratings, q.ORPHAN_RATINGS_SQL),
    (q.late_ratings, q.LATE_RATINGS_SQL),
    (q.grader_overlap, q.GRADER_OVERLAP_SQL),
    (q.grading_list_coverage, q.GRADING_LIST_COVERAGE_SQL),
    (q.rare_grading_movies, q.RARE_GRADING_MOVIES_SQL),
    (g.grading_list_scan, g.GRADING_LIST_SCAN_SQL),
    (g.preferences_scan, g.PREFERENCES_SCAN_SQL),
    (g.preferences_as_ratings, g.PREFERENCES_AS_RATINGS_SQL),
    (g.preferences_sink, g.PREFERENCES_SINK_SQL),
    (g.classify_grades, g.CLASSIFY_GRADES_SQL),
    (g.first_grades, g.FIRST_GRADES_SQL),
    (g.grading_session_summary, g.GRADING_SESSION_SUMMARY_SQL),
    (g.collect_preferences, g.COLLECT_PREFERENCES_SQL),
    (g.shuffled_grading_order, g.SHUFFLED_GRADING_ORDER_SQL),
    (g.preference_report, g.PREFERENCE_REPORT_SQL),
    (g.training_with_preferences, g.TRAINING_WITH_PREFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql) >= 0

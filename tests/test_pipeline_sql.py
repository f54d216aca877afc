"""Batch pipeline results against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from panelspark.plans import jobs
from panelspark.operators import match_sql, pivot_sql
from panelspark.plans import batch_sql, complete_sql, input_problems_sql
from panelspark.sources import ingest_sql
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("ingest_library_exports", jobs.ingest_library_exports, ingest_sql.INGEST_LIBRARY_EXPORTS_SQL),
    ("ingest_read_shelf", jobs.ingest_read_shelf, ingest_sql.INGEST_READ_SHELF_SQL),
    ("ingest_meeting_log", jobs.ingest_meeting_log, ingest_sql.INGEST_MEETING_LOG_SQL),
    ("ingest_overlay", jobs.ingest_overlay, ingest_sql.INGEST_OVERLAY_SQL),
    ("pivot_ratings", jobs.pivot_ratings, pivot_sql.PIVOT_RATINGS_SQL),
    ("process_club_ratings", jobs.process_club_ratings, batch_sql.PROCESSED_ROWS_SQL),
    ("dashboard_dataset", jobs.dashboard_dataset, batch_sql.DASHBOARD_ROWS_SQL),
    ("unmatched_meetings", jobs.unmatched_meetings, batch_sql.UNMATCHED_MEETINGS_SQL),
    ("complete_club_table", jobs.complete_club_table, complete_sql.COMPLETE_CLUB_TABLE_SQL),
    ("input_problems", jobs.input_problems, input_problems_sql.INPUT_PROBLEMS_SQL),
    ("run_summary", jobs.run_summary, batch_sql.RUN_SUMMARY_SQL),
    ("match_titles_inner", jobs.match_titles_inner, match_sql.MATCH_TITLES_INNER_SQL),
    ("match_titles_right", jobs.match_titles_right, match_sql.MATCH_TITLES_RIGHT_SQL),
    ("match_titles_full", jobs.match_titles_full, match_sql.MATCH_TITLES_FULL_SQL),
    ("match_titles_semi", jobs.match_titles_semi, match_sql.MATCH_TITLES_SEMI_SQL),
    ("match_titles_cross", jobs.match_titles_cross, match_sql.MATCH_TITLES_CROSS_SQL),
    ("merge_overlay", jobs.merge_overlay, batch_sql.MERGE_OVERLAY_SQL),
    ("unmapped_export_files", jobs.unmapped_export_files, ingest_sql.UNMAPPED_EXPORT_FILES_SQL),
    ("export_validation_report", jobs.export_validation_report, ingest_sql.EXPORT_VALIDATION_REPORT_SQL),
    ("normalise_titles", jobs.normalise_titles, ingest_sql.NORMALISE_TITLES_SQL),
    ("rater_file_mapping", jobs.rater_file_mapping, ingest_sql.RATER_FILE_MAPPING_SQL),
    ("active_raters", jobs.active_raters, ingest_sql.ACTIVE_RATERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)

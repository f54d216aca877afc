"""DuckDB statement of the list of input problems, for comparison."""

from panelspark.plans.batch_sql import PROCESSED_ROWS_SQL, UNMATCHED_MEETINGS_SQL
from panelspark.sources.ingest_sql import INGEST_MEETING_LOG_SQL, INGEST_OVERLAY_SQL, UNMAPPED_EXPORT_FILES_SQL

INPUT_PROBLEMS_SQL = f"""
WITH log AS ({INGEST_MEETING_LOG_SQL}), sheet AS ({INGEST_OVERLAY_SQL}),
files AS (SELECT source_file FROM library_exports UNION SELECT source_file FROM export_text)
SELECT NULL::BIGINT AS club_id, 'file unregistered' AS problem, source_file AS subject, n_rows FROM ({UNMAPPED_EXPORT_FILES_SQL})
UNION ALL
SELECT club_id, 'export missing', export_file, count(*) FROM raters r
WHERE export_file IS NOT NULL AND NOT EXISTS (SELECT 1 FROM files f WHERE ends_with(f.source_file, '/' || r.export_file)) GROUP BY ALL
UNION ALL
SELECT club_id, 'meeting unmatched', meeting_no::VARCHAR, count(*) FROM ({UNMATCHED_MEETINGS_SQL}) GROUP BY ALL
UNION ALL
SELECT club_id, 'meeting undated', meeting_no::VARCHAR, count(*) FROM log WHERE meeting_date IS NULL GROUP BY ALL
UNION ALL
SELECT club_id, 'meeting doubled', meeting_no::VARCHAR, count(*) FROM ({PROCESSED_ROWS_SQL}) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT club_id, 'sheet name unknown', rater_name, count(*) FROM sheet s
WHERE NOT EXISTS (SELECT 1 FROM raters r WHERE r.club_id = s.club_id AND r.display_name = s.rater_name) GROUP BY ALL
UNION ALL
SELECT club_id, 'sheet title unused', lower(title), count(*) FROM sheet s
WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.club_id = s.club_id AND lower(l.title) = lower(s.title)) GROUP BY ALL
"""

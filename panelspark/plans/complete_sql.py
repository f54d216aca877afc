"""DuckDB statement of the club table with every meeting once, for comparison."""

from panelspark.plans.log_repair_sql import IDENTIFY_UNMATCHED_SQL
from panelspark.sources.ingest_sql import INGEST_LIBRARY_EXPORTS_SQL, INGEST_MEETING_LOG_SQL, INGEST_OVERLAY_SQL

COMPLETE_CLUB_TABLE_SQL = f"""
WITH ex AS ({INGEST_LIBRARY_EXPORTS_SQL}), log AS ({INGEST_MEETING_LOG_SQL}), sheet AS ({INGEST_OVERLAY_SQL}), repairs AS ({IDENTIFY_UNMATCHED_SQL}),
spread AS (SELECT club_id, book_id, count(DISTINCT rater_id) AS n FROM ex GROUP BY ALL),
titled AS (
    SELECT club_id, lower(title) AS k, book_id, row_number() OVER (PARTITION BY club_id, lower(title) ORDER BY n DESC, book_id) AS place
    FROM (SELECT DISTINCT club_id, title, book_id FROM ex) JOIN spread USING (club_id, book_id)
),
repaired AS (SELECT club_id, meeting_no, book_id, row_number() OVER (PARTITION BY club_id, meeting_no ORDER BY edits, in_own_club DESC, book_id) AS place FROM repairs),
found AS (
    SELECT log.*, coalesce(t.book_id, r.book_id) AS book_id, CASE WHEN t.book_id IS NOT NULL THEN 'title' WHEN r.book_id IS NOT NULL THEN 'repair' END AS matched_by
    FROM log LEFT JOIN titled t ON t.club_id = log.club_id AND t.k = lower(log.title) AND t.place = 1
    LEFT JOIN repaired r ON r.club_id = log.club_id AND r.meeting_no = log.meeting_no AND r.place = 1
),
own AS (
    SELECT f.club_id, f.meeting_no, rater_name, avg(rating) AS v FROM found f JOIN ex ON ex.club_id = f.club_id AND ex.book_id = f.book_id WHERE rating IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT f.club_id, f.meeting_no, rater_name, avg(rating) AS v FROM found f JOIN sheet s ON s.club_id = f.club_id AND lower(s.title) = lower(f.title) WHERE rating IS NOT NULL GROUP BY ALL
),
merged AS (SELECT * FROM own UNION ALL SELECT * FROM filled ANTI JOIN own USING (club_id, meeting_no, rater_name)),
maps AS (
    SELECT club_id, meeting_no, map(list(rater_name ORDER BY rater_name), list(v ORDER BY rater_name)) AS ratings,
           avg(v) FILTER ((club_id, rater_name) IN (SELECT (club_id, display_name) FROM raters)) AS panel_mean
    FROM merged GROUP BY ALL
),
external AS (SELECT book_id, avg(external_rating) AS external_rating FROM ex GROUP BY ALL)
SELECT f.club_id, f.meeting_no, meeting_date, title, author, proposed_by, f.book_id, matched_by, external_rating, coalesce(ratings, MAP {{}}) AS ratings, panel_mean
FROM found f LEFT JOIN maps m ON m.club_id = f.club_id AND m.meeting_no = f.meeting_no LEFT JOIN external e ON e.book_id = f.book_id
"""

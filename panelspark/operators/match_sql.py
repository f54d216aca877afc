"""DuckDB SQL that states what the case-insensitive title matches return, for each join kind."""

from __future__ import annotations

from panelspark.operators.pivot_sql import ITEMS_CTE
from panelspark.sources.ingest_sql import MEETING_LOG_CTE

MATCH_OUTPUT_COLUMNS = """club_id, meeting_no, title, author, title_right, author_right, publication_year, panel_mean"""

_MATCH_BASE = "WITH " + ITEMS_CTE + "," + MEETING_LOG_CTE

MATCH_TITLES_INNER_SQL = _MATCH_BASE + """
SELECT l.club_id, l.meeting_no, l.title, l.author, i.title AS title_right, i.author AS author_right,
       i.publication_year, i.panel_mean
FROM log l JOIN items i ON l.club_id = i.club_id AND lower(l.title) = lower(i.title)
"""

MATCH_TITLES_RIGHT_SQL = _MATCH_BASE + """
SELECT COALESCE(l.club_id, i.club_id) AS club_id, l.meeting_no, l.title, l.author, i.title AS title_right,
       i.author AS author_right, i.publication_year, i.panel_mean
FROM log l RIGHT JOIN items i ON l.club_id = i.club_id AND lower(l.title) = lower(i.title)
"""

MATCH_TITLES_FULL_SQL = _MATCH_BASE + """
SELECT COALESCE(l.club_id, i.club_id) AS club_id, l.meeting_no, l.title, l.author, i.title AS title_right,
       i.author AS author_right, i.publication_year, i.panel_mean
FROM log l FULL JOIN items i ON l.club_id = i.club_id AND lower(l.title) = lower(i.title)
"""

MATCH_TITLES_SEMI_SQL = _MATCH_BASE + """
SELECT l.* FROM log l
WHERE EXISTS (SELECT 1 FROM items i WHERE i.club_id = l.club_id AND lower(i.title) = lower(l.title))
"""

MATCH_TITLES_CROSS_SQL = _MATCH_BASE + """
SELECT l.club_id, l.meeting_no, l.title, l.author, i.title AS title_right, i.author AS author_right,
       i.publication_year, i.panel_mean
FROM log l JOIN items i ON l.club_id = i.club_id
"""

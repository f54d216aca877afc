"""DuckDB SQL that states what the batch job returns: processed, dashboard and unmatched rows, counts.

``PROCESSED_CTE`` builds the processed rows (``processed``), the dashboard rows
(``ds``), every merged rating entry (``all_e``) and the registered raters'
entries (``ent``); the dashboard statements start from it.
"""

from __future__ import annotations

from panelspark.operators.pivot_sql import ITEMS_CTE
from panelspark.sources.ingest_sql import MEETING_LOG_CTE, SHEET_CTE

PROCESSED_CTE = "WITH " + ITEMS_CTE + "," + MEETING_LOG_CTE + "," + SHEET_CTE + """,
matched AS (
  SELECT l.*, i.title AS title_right, i.author AS author_right, i.publication_year, i.external_rating, i.pages,
         i.ratings AS item_ratings, row_number() OVER () AS rid
  FROM log l LEFT JOIN items i ON l.club_id = i.club_id AND lower(l.title) = lower(i.title)
),
item_e AS (
  SELECT rid, unnest(map_keys(item_ratings)) AS name, unnest(map_values(item_ratings)) AS v
  FROM matched WHERE item_ratings IS NOT NULL
),
sheet_e AS (
  SELECT m.rid, s.rater_name AS name, s.v FROM matched m JOIN sheet s ON s.club_id = m.club_id AND s.k = lower(m.title)
),
all_e AS (
  SELECT rid, name, v, false AS from_sheet FROM item_e
  UNION ALL
  SELECT rid, name, v, true AS from_sheet FROM sheet_e s
  WHERE NOT EXISTS (SELECT 1 FROM item_e i WHERE i.rid = s.rid AND i.name = s.name)
),
reg AS (SELECT DISTINCT club_id, display_name FROM raters),
emap AS (SELECT rid, map_from_entries(list(struct_pack(key := name, value := v))) AS ratings FROM all_e GROUP BY rid),
pm AS (
  SELECT a.rid, avg(a.v) AS panel_mean
  FROM all_e a JOIN matched m ON a.rid = m.rid JOIN reg ON reg.club_id = m.club_id AND reg.display_name = a.name
  GROUP BY a.rid
),
processed AS (
  SELECT m.rid, m.club_id, m.meeting_no, m.meeting_date, m.title, m.author, m.proposed_by, m.location,
         m.title_right, m.author_right, m.publication_year, m.external_rating, m.pages,
         COALESCE(emap.ratings, MAP {}::MAP(VARCHAR, DOUBLE)) AS ratings, pm.panel_mean
  FROM matched m LEFT JOIN emap ON emap.rid = m.rid LEFT JOIN pm ON pm.rid = m.rid
),
ds AS (SELECT * FROM processed WHERE meeting_date IS NOT NULL),
ent AS (
  SELECT d.rid, d.club_id, d.meeting_no, d.title_right, d.author_right, d.publication_year, a.name AS rater_name, a.v AS rating
  FROM ds d JOIN all_e a ON a.rid = d.rid JOIN reg ON reg.club_id = d.club_id AND reg.display_name = a.name
)
"""

PROCESSED_OUT = """club_id, meeting_no, meeting_date, title, author, proposed_by, location, title_right, author_right,
 publication_year, external_rating, pages, ratings, panel_mean"""

PROCESSED_ROWS_SQL = PROCESSED_CTE + f" SELECT {PROCESSED_OUT} FROM processed"

DASHBOARD_ROWS_SQL = PROCESSED_CTE + f" SELECT {PROCESSED_OUT} FROM ds"

UNMATCHED_MEETINGS_SQL = "WITH " + ITEMS_CTE + "," + MEETING_LOG_CTE + """
SELECT l.* FROM log l
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.club_id = l.club_id AND lower(i.title) = lower(l.title))
"""

RUN_SUMMARY_SQL = PROCESSED_CTE + """,
unmatched AS (
  SELECT l.* FROM log l
  WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.club_id = l.club_id AND lower(i.title) = lower(l.title))
)
SELECT 'processed' AS output, count(*)::BIGINT AS n_rows FROM processed
UNION ALL SELECT 'unmatched', count(*)::BIGINT FROM unmatched
UNION ALL SELECT 'combined', count(*)::BIGINT FROM combined
"""

MERGE_OVERLAY_SQL = PROCESSED_CTE + """
SELECT p.club_id, p.meeting_no, p.title_right, p.author_right, p.publication_year, a.name AS rater_name,
       a.v AS rating, a.from_sheet
FROM processed p JOIN all_e a ON a.rid = p.rid
"""

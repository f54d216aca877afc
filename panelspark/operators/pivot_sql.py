"""DuckDB SQL that states what the pivot returns: one row per club item with rater means."""

from __future__ import annotations

from panelspark.sources.ingest_sql import COMBINED_CTE

ITEMS_CTE = COMBINED_CTE + """,
item_base AS (
  SELECT club_id, title, author, publication_year,
         ((sum((external_exact * 1000000000000000000)::HUGEINT) // count(external_exact))::VARCHAR || 'e-18')::DOUBLE
           AS external_rating, avg(pages) AS pages
  FROM combined GROUP BY ALL
),
rater_means AS (
  SELECT club_id, title, author, publication_year, rater_name, avg(rating) AS m
  FROM combined GROUP BY ALL HAVING avg(rating) IS NOT NULL
),
rater_maps AS (
  SELECT club_id, title, author, publication_year,
         map_from_entries(list(struct_pack(key := rater_name, value := m))) AS ratings,
         count(*) AS n_raters, avg(m) AS panel_mean
  FROM rater_means GROUP BY ALL
),
items AS (
  SELECT b.club_id, b.title, b.author, b.publication_year, b.external_rating, b.pages,
         COALESCE(m.ratings, MAP {}::MAP(VARCHAR, DOUBLE)) AS ratings,
         COALESCE(m.n_raters, 0)::BIGINT AS n_raters, m.panel_mean
  FROM item_base b LEFT JOIN rater_maps m
    ON b.club_id = m.club_id AND b.title = m.title AND b.author = m.author
   AND b.publication_year IS NOT DISTINCT FROM m.publication_year
)"""

PIVOT_RATINGS_SQL = "WITH " + ITEMS_CTE + " SELECT * FROM items"

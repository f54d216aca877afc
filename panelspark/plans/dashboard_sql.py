"""DuckDB SQL that states what each dashboard question returns.

Each constant is a complete statement over the input tables (views named
like the tables); ``ds`` is the dashboard rows and ``ent`` the registered
raters' entries of those rows (see :mod:`panelspark.plans.batch_sql`).
Fixed-decimal text uses printf, which rounds the exact binary value.
"""

from __future__ import annotations

from panelspark.plans.batch_sql import PROCESSED_CTE

_K = "club_id, meeting_no, title_right, author_right, publication_year"
_ORDER_KEYS = "meeting_no ASC NULLS FIRST, title_right ASC NULLS FIRST, author_right ASC NULLS FIRST, publication_year ASC NULLS FIRST"
_AS_OF = "DATE '2027-01-01'"

RATER_STATS_SQL = PROCESSED_CTE + """
SELECT club_id, rater_name, count(*)::BIGINT AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ent GROUP BY ALL
"""

RATER_ORDER_SQL = PROCESSED_CTE + """,
m AS (SELECT club_id, rater_name, avg(rating) AS mean_rating FROM ent WHERE rating <> 0 GROUP BY ALL)
SELECT club_id, rater_name, mean_rating, least(greatest((mean_rating - 2) / 2, 0.0), 1.0) AS color_score,
       row_number() OVER (PARTITION BY club_id ORDER BY mean_rating, rater_name)::INT AS position
FROM m
"""

RATING_HISTOGRAM_EXACT_SQL = PROCESSED_CTE + """
SELECT club_id, rater_name,
  count(*) FILTER (WHERE rating = 1)::BIGINT AS n1, count(*) FILTER (WHERE rating = 2)::BIGINT AS n2,
  count(*) FILTER (WHERE rating = 3)::BIGINT AS n3, count(*) FILTER (WHERE rating = 4)::BIGINT AS n4,
  count(*) FILTER (WHERE rating = 5)::BIGINT AS n5
FROM ent GROUP BY ALL
"""

RATING_HISTOGRAM_BINNED_SQL = PROCESSED_CTE + """,
v AS (SELECT club_id, rater_name, rating FROM ent WHERE rating <> 0),
who AS (SELECT DISTINCT club_id, rater_name FROM v),
bins AS (SELECT range::INT AS bin FROM range(1, 6))
SELECT w.club_id, w.rater_name, b.bin,
  (SELECT count(*) FROM v WHERE v.club_id = w.club_id AND v.rater_name = w.rater_name
     AND v.rating >= b.bin - 0.5 AND (v.rating < b.bin + 0.5 OR (b.bin = 5 AND v.rating = 5.5)))::BIGINT AS n_values
FROM who w CROSS JOIN bins b
"""

UNPIVOT_RATINGS_SQL = PROCESSED_CTE + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, d.meeting_date, a.name AS rater_name, a.v AS rating
FROM ds d JOIN all_e a ON a.rid = d.rid WHERE a.v <> 0
"""

RATING_DISTRIBUTION_SQL = PROCESSED_CTE + """
SELECT d.club_id, a.v AS rating, a.name AS rater_name, count(*)::BIGINT AS n_values
FROM ds d JOIN all_e a ON a.rid = d.rid WHERE a.v <> 0 GROUP BY ALL
"""

HEADLINE_METRICS_SQL = PROCESSED_CTE + """,
per_club AS (
  SELECT club_id, count(*)::BIGINT AS n_rows, COALESCE(avg(external_rating), 0.0) AS mean_external,
         COALESCE(avg(panel_mean), 0.0) AS mean_panel, min(meeting_date) AS first_date, max(meeting_date) AS last_date
  FROM ds GROUP BY club_id
),
cnt AS (SELECT club_id, rater_name, count(*) AS n FROM ent GROUP BY ALL),
scored AS (
  SELECT r.club_id, r.display_name, r.list_order, COALESCE(c.n, 0) AS n
  FROM raters r LEFT JOIN cnt c ON c.club_id = r.club_id AND c.rater_name = r.display_name
),
best AS (
  SELECT club_id, display_name AS most_active FROM (
    SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY n DESC, list_order ASC, display_name DESC) AS rn
    FROM scored) WHERE rn = 1
),
dd AS (SELECT *, date_diff('day', first_date, last_date) AS d FROM per_club)
SELECT dd.club_id, n_rows, mean_external, mean_panel, most_active, first_date, last_date,
       CASE WHEN d // 365 > 0 THEN (d // 365)::VARCHAR || 'y ' || ((d % 365) // 30)::VARCHAR || 'm'
            ELSE ((d % 365) // 30)::VARCHAR || 'm' END AS duration_text
FROM dd LEFT JOIN best USING (club_id)
"""

MEETINGS_PER_YEAR_SQL = PROCESSED_CTE + """
SELECT club_id, year(meeting_date)::INT AS year, count(*)::BIGINT AS n_rows FROM ds GROUP BY ALL
"""

MEETINGS_PER_MONTH_SQL = PROCESSED_CTE + """
SELECT club_id, year(meeting_date)::INT AS year, month(meeting_date)::INT AS month, count(*)::BIGINT AS n_rows
FROM ds GROUP BY ALL
"""

ITEMS_PER_DECADE_SQL = PROCESSED_CTE + """
SELECT club_id, (floor(publication_year / 10) * 10)::BIGINT AS decade,
       (floor(publication_year / 10) * 10)::BIGINT::VARCHAR || 's' AS decade_label, count(*)::BIGINT AS n_rows
FROM ds WHERE publication_year IS NOT NULL GROUP BY ALL
"""

_ROW_STATS = """,
rs AS (
  SELECT rid, count(*) AS n, max(rating) - min(rating) AS spread,
         CASE WHEN count(*) >= 2 THEN sqrt(greatest((count(*) * sum(rating * rating) - sum(rating) * sum(rating))
                                                    / (count(*) * (count(*) - 1)), 0.0)) END AS sd
  FROM ent GROUP BY rid
)"""

ITEM_RATING_SPREAD_SQL = PROCESSED_CTE + _ROW_STATS + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, COALESCE(rs.n, 0)::BIGINT AS n_rated, rs.sd AS rating_std,
       rs.spread AS rating_spread
FROM ds d LEFT JOIN rs ON rs.rid = d.rid
"""

_PROFILE = """,
prof AS (SELECT rid, avg(rating) AS a, count(*) AS n FROM ent WHERE rating <> 0 GROUP BY rid),
nreg AS (SELECT club_id, count(*) AS n FROM raters GROUP BY club_id)"""

ITEM_PROFILE_SQL = PROCESSED_CTE + _PROFILE + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, COALESCE(prof.a, 0.0) AS avg_rating, COALESCE(prof.n, 0)::BIGINT AS n_rated,
       COALESCE(nreg.n, 0)::BIGINT AS n_raters
FROM ds d LEFT JOIN prof ON prof.rid = d.rid LEFT JOIN nreg ON nreg.club_id = d.club_id
"""

_RANK = """,
rk AS (
  SELECT d.rid,
    CASE WHEN d.panel_mean IS NOT NULL THEN 1 + (SELECT count(*) FROM ds d2
         WHERE d2.club_id = d.club_id AND d2.panel_mean >= d.panel_mean + 0.001) END AS position,
    (SELECT count(*) FROM ds d3 WHERE d3.club_id = d.club_id) AS n_rows
  FROM ds d
)"""

ITEM_RANK_PERCENTILE_SQL = PROCESSED_CTE + _RANK + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, d.panel_mean, rk.position::BIGINT AS position, rk.n_rows::BIGINT AS n_rows,
       floor((rk.n_rows - rk.position + 1) / rk.n_rows * 100)::INT AS percentile
FROM ds d JOIN rk ON rk.rid = d.rid
"""

ITEM_DEEP_DIVE_SQL = PROCESSED_CTE + _RANK + _PROFILE + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, rk.position::BIGINT AS position,
       floor((rk.n_rows - rk.position + 1) / rk.n_rows * 100)::INT AS percentile,
       COALESCE(prof.a, 0.0) AS avg_rating, COALESCE(prof.n, 0)::BIGINT AS n_rated,
       COALESCE(nreg.n, 0)::BIGINT AS n_raters,
       CASE WHEN d.title IS NOT NULL THEN substr(d.title, 1, 20) || '...' END AS short_title
FROM ds d JOIN rk ON rk.rid = d.rid LEFT JOIN prof ON prof.rid = d.rid LEFT JOIN nreg ON nreg.club_id = d.club_id
"""

RANKING_TABLE_SQL = PROCESSED_CTE + f"""
SELECT club_id,
  row_number() OVER (PARTITION BY club_id ORDER BY panel_mean DESC NULLS LAST, {_ORDER_KEYS})::INT AS rank,
  meeting_no, title, author, proposed_by, meeting_date, publication_year,
  printf('%.2f', panel_mean)::DOUBLE AS panel_rating, printf('%.2f', external_rating)::DOUBLE AS external,
  printf('%.0f', pages)::DOUBLE AS pages_rounded
FROM ds
"""

DISCREPANCY_LIST_SQL = PROCESSED_CTE + f"""
SELECT {_K}, title, panel_mean - external_rating AS diff,
  row_number() OVER (PARTITION BY club_id ORDER BY panel_mean - external_rating ASC, {_ORDER_KEYS})::INT
    AS position
FROM ds WHERE panel_mean IS NOT NULL AND external_rating IS NOT NULL
"""

TOP_POLARISING_SQL = PROCESSED_CTE + _ROW_STATS + f""",
sc AS (SELECT d.*, rs.sd AS rating_std FROM ds d JOIN rs ON rs.rid = d.rid WHERE rs.n >= 2),
rn AS (SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY rating_std DESC, {_ORDER_KEYS})::INT AS rank FROM sc)
SELECT club_id, rank, meeting_no, title_right, author_right, publication_year, title, rating_std FROM rn WHERE rank <= 10
"""

PAST_ITEMS_SQL = PROCESSED_CTE + f""",
hp AS (SELECT club_id, bool_or(meeting_date < {_AS_OF}) AS has_past FROM ds GROUP BY club_id),
ch AS (SELECT d.* FROM ds d JOIN hp USING (club_id) WHERE d.meeting_date < {_AS_OF} OR NOT hp.has_past)
SELECT {_K}, meeting_date, title,
  row_number() OVER (PARTITION BY club_id ORDER BY meeting_date DESC, meeting_no DESC,
     title_right ASC NULLS FIRST, author_right ASC NULLS FIRST, publication_year ASC NULLS FIRST)::INT AS recency
FROM ch
"""

NEXT_MEETING_SQL = PROCESSED_CTE + f""",
pick AS (
  SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY
     (meeting_date >= {_AS_OF}) DESC,
     CASE WHEN meeting_date >= {_AS_OF} THEN meeting_date END ASC,
     CASE WHEN meeting_date < {_AS_OF} THEN meeting_date END DESC,
     {_ORDER_KEYS}) AS rn
  FROM ds
),
b AS (SELECT *, meeting_date >= {_AS_OF} AS upcoming, abs(date_diff('day', {_AS_OF}, meeting_date))::INT AS days,
             strftime(meeting_date, '%b %d') AS date_text FROM pick WHERE rn = 1)
SELECT club_id, meeting_no, title, author, meeting_date, upcoming, days, date_text,
  date_text || CASE WHEN NOT upcoming THEN ' (' || days || ' days ago)'
                    WHEN days = 0 THEN ' (TODAY)' WHEN days = 1 THEN ' (TOMORROW)'
                    ELSE ' (' || days || ' days left)' END AS countdown_text,
  CASE WHEN publication_year > 0 THEN publication_year::VARCHAR ELSE 'N/A' END AS year_text,
  CASE WHEN pages > 0 THEN floor(pages)::BIGINT::VARCHAR ELSE 'N/A' END AS pages_text
FROM b
"""

_ERA = """,
era AS (
  SELECT d.rid,
    (SELECT avg(d2.panel_mean) FROM ds d2 WHERE d2.club_id = d.club_id AND d2.publication_year IS NOT NULL
        AND d2.publication_year BETWEEN d.publication_year - 10 AND d.publication_year + 10) AS em
  FROM ds d
)"""

ERA_COMPARISON_SQL = PROCESSED_CTE + _ERA + f"""
SELECT {_K.replace('club_id', 'd.club_id')}, d.panel_mean, COALESCE(era.em, 0.0) AS era_mean,
       COALESCE(era.em IS NOT NULL AND d.panel_mean > era.em, false) AS above_era
FROM ds d JOIN era ON era.rid = d.rid
"""

ITEM_INSIGHTS_SQL = PROCESSED_CTE + _ERA + _ROW_STATS + f"""
SELECT {_K.replace('club_id', 'd.club_id')},
  CASE WHEN d.publication_year < 1960 THEN 'Golden Age (pre-1960)'
       WHEN d.publication_year < 1980 THEN 'New Wave (1960s-70s)'
       WHEN d.publication_year < 2000 THEN 'Cyberpunk Era (1980s-90s)'
       ELSE 'Modern (2000+)' END AS era_label,
  COALESCE(era.em, 0.0) AS era_mean,
  COALESCE(era.em IS NOT NULL AND d.panel_mean > era.em, false) AS above_era,
  COALESCE(rs.n, 0)::BIGINT AS n_rated,
  COALESCE(rs.spread, 0.0) AS rating_spread,
  CASE WHEN COALESCE(rs.n, 0) = 0 THEN 'No ratings' WHEN rs.spread < 1 THEN 'High consensus'
       WHEN rs.spread < 2 THEN 'Good agreement' ELSE 'Mixed opinions' END AS consensus,
  CASE WHEN d.panel_mean IS NULL OR d.external_rating IS NULL THEN NULL
       WHEN d.panel_mean - d.external_rating > 0 THEN 'higher by ' || printf('%.2f', abs(d.panel_mean - d.external_rating))
       WHEN d.panel_mean - d.external_rating < 0 THEN 'lower by ' || printf('%.2f', abs(d.panel_mean - d.external_rating))
       ELSE 'match' END AS compare_text
FROM ds d JOIN era ON era.rid = d.rid LEFT JOIN rs ON rs.rid = d.rid
"""

VOTER_TEXT_BY_ITEM_SQL = PROCESSED_CTE + f""",
ro AS (SELECT club_id, display_name, min(list_order) AS list_order FROM raters GROUP BY ALL),
vt AS (
  SELECT e.rid, string_agg(e.rater_name || ': ' || printf('%.1f', e.rating), '<br>' ORDER BY ro.list_order, e.rater_name) AS t
  FROM ent e JOIN ro ON ro.club_id = e.club_id AND ro.display_name = e.rater_name
  WHERE e.rating <> 0 GROUP BY e.rid
)
SELECT {_K.replace('club_id', 'd.club_id')}, d.meeting_date, d.panel_mean, COALESCE(vt.t, '') AS voter_text
FROM ds d LEFT JOIN vt ON vt.rid = d.rid
"""

RATER_ITEM_MATRIX_SQL = PROCESSED_CTE + f""",
cells AS (
  SELECT d.*, r.display_name AS rater_name, r.list_order AS row_order, a.v AS rating
  FROM ds d JOIN raters r ON r.club_id = d.club_id
  LEFT JOIN all_e a ON a.rid = d.rid AND a.name = r.display_name
)
SELECT {_K}, rater_name, row_order::INT AS row_order, rating,
  '<b>' || rater_name || '</b><br>Book: ' || COALESCE(title, '') || '<br>' ||
     CASE WHEN rating IS NULL THEN 'No rating' ELSE 'Rating: ' || printf('%.1f', rating) END AS label,
  CASE WHEN rating IS NOT NULL THEN 'rgba(' || floor(255.0 * (1 - least(greatest((rating - 1) / 4, 0.0), 1.0)))::BIGINT
       || ', ' || floor(255.0 * least(greatest((rating - 1) / 4, 0.0), 1.0))::BIGINT || ', 0, 0.3)' END AS color
FROM cells
"""

SCATTER_DATA_SQL = PROCESSED_CTE + f"""
SELECT {_K}, COALESCE(title, 'Unknown') AS title, COALESCE(author, 'Unknown') AS author,
  COALESCE(external_rating, 0.0) AS external_rating, COALESCE(panel_mean, 0.0) AS panel_mean,
  strftime(meeting_date, '%B %d, %Y') AS date_text
FROM ds
"""

_ACTIVE_PROPOSERS = """,
ap AS (
  SELECT club_id, proposed_by, count(title)::BIGINT AS n_proposed FROM processed
  WHERE proposed_by IS NOT NULL GROUP BY ALL
),
active_proposers AS (
  SELECT * FROM ap WHERE n_proposed > 2 OR EXISTS (
    SELECT 1 FROM raters r WHERE r.club_id = ap.club_id AND r.display_name = ap.proposed_by AND r.export_file IS NOT NULL)
)"""

ACTIVE_PROPOSERS_SQL = PROCESSED_CTE + _ACTIVE_PROPOSERS + " SELECT * FROM active_proposers"

PROPOSER_COUNT_LINES_SQL = PROCESSED_CTE + _ACTIVE_PROPOSERS + """
SELECT club_id, proposed_by,
  '- ' || rpad(proposed_by, greatest(15, length(proposed_by))::INT, '.') || ' ' || n_proposed || ' books' AS line
FROM active_proposers
"""

_PROPOSER_STATS = """,
pg AS (SELECT club_id, proposed_by, avg(panel_mean) AS mean_panel, count(panel_mean)::BIGINT AS n_rated FROM ds GROUP BY ALL),
kept AS (
  SELECT * FROM pg WHERE n_rated >= 3 OR EXISTS (
    SELECT 1 FROM raters r WHERE r.club_id = pg.club_id AND r.display_name = pg.proposed_by AND r.active)
)"""

PROPOSER_STATS_SQL = PROCESSED_CTE + _PROPOSER_STATS + " SELECT * FROM kept"

PROPOSER_BOX_STATS_SQL = PROCESSED_CTE + _PROPOSER_STATS + """
SELECT d.club_id, d.proposed_by, count(*)::BIGINT AS n, min(d.panel_mean) AS min_value,
  quantile_cont(d.panel_mean, 0.25) AS q1, quantile_cont(d.panel_mean, 0.5) AS median,
  quantile_cont(d.panel_mean, 0.75) AS q3, max(d.panel_mean) AS max_value, avg(d.panel_mean) AS mean_value
FROM ds d JOIN kept k ON k.club_id = d.club_id AND k.proposed_by IS NOT DISTINCT FROM d.proposed_by
WHERE d.panel_mean IS NOT NULL GROUP BY ALL
"""

_PAIRS = """,
ecount AS (SELECT club_id, rater_name FROM ent GROUP BY ALL HAVING count(*) >= 5),
elig AS (
  SELECT e.club_id, e.rater_name, min(r.list_order) AS o
  FROM ecount e JOIN raters r ON r.club_id = e.club_id AND r.display_name = e.rater_name
  GROUP BY ALL
),
pairs AS (
  SELECT a.club_id, a.rater_name AS rater_1, b.rater_name AS rater_2
  FROM elig a JOIN elig b ON a.club_id = b.club_id AND (a.o < b.o OR (a.o = b.o AND a.rater_name < b.rater_name))
),
pr AS (
  SELECT p.club_id, p.rater_1, p.rater_2, x.rid, x.rating AS rating_1, y.rating AS rating_2
  FROM pairs p JOIN ent x ON x.club_id = p.club_id AND x.rater_name = p.rater_1
  JOIN ent y ON y.rid = x.rid AND y.rater_name = p.rater_2
),
ps AS (
  SELECT club_id, rater_1, rater_2, count(*) AS n,
    CASE WHEN count(*) >= 3 AND min(rating_1) < max(rating_1) AND min(rating_2) < max(rating_2) THEN true ELSE false END AS ok,
    covar_pop(rating_1, rating_2) / (stddev_pop(rating_1) * stddev_pop(rating_2)) AS c
  FROM pr GROUP BY ALL
),
pc AS (
  SELECT p.club_id, p.rater_1, p.rater_2, COALESCE(ps.n, 0)::BIGINT AS n_shared, COALESCE(ps.ok, false) AS computed,
         CASE WHEN COALESCE(ps.ok, false) THEN ps.c ELSE 0.0 END AS corr
  FROM pairs p LEFT JOIN ps USING (club_id, rater_1, rater_2)
)"""

RATER_PAIR_CORRELATION_SQL = PROCESSED_CTE + _PAIRS + " SELECT * FROM pc"

CORRELATION_MATRIX_SQL = PROCESSED_CTE + _PAIRS + """
SELECT club_id, rater_1 AS row_rater, rater_2 AS col_rater, printf('%.3f', corr)::DOUBLE AS value FROM pc
UNION ALL SELECT club_id, rater_2, rater_1, printf('%.3f', corr)::DOUBLE FROM pc
UNION ALL SELECT club_id, rater_name, rater_name, 1.0 FROM elig
"""

SHARED_ITEMS_PER_PAIR_SQL = PROCESSED_CTE + _PAIRS + """
SELECT pr.club_id, pr.rater_1, pr.rater_2, d.meeting_no, d.title_right, d.author_right, d.publication_year,
       d.title, d.author, pr.rating_1, pr.rating_2
FROM pr JOIN pc USING (club_id, rater_1, rater_2) JOIN ds d ON d.rid = pr.rid
WHERE pc.computed
"""

PANEL_TREND_SQL = PROCESSED_CTE + f""",
pts AS (SELECT *, date_diff('day', DATE '1970-01-01', meeting_date)::DOUBLE AS x FROM ds WHERE panel_mean IS NOT NULL),
fit AS (
  SELECT club_id, regr_slope(panel_mean, x) AS slope_per_day, regr_intercept(panel_mean, x) AS intercept
  FROM pts GROUP BY club_id HAVING count(*) >= 2 AND min(x) < max(x)
)
SELECT {_K.replace('club_id', 'p.club_id')}, p.meeting_date, p.panel_mean, f.slope_per_day, f.intercept,
       f.intercept + f.slope_per_day * p.x AS fitted
FROM pts p JOIN fit f ON f.club_id = p.club_id
"""

ROLLING_PANEL_MEAN_SQL = PROCESSED_CTE + f"""
SELECT {_K}, meeting_date,
  avg(panel_mean) OVER (PARTITION BY club_id ORDER BY meeting_date ASC NULLS FIRST, {_ORDER_KEYS}
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM ds
"""

ROLLING_PANEL_MEAN_GLOBAL_SQL = PROCESSED_CTE + f"""
SELECT {_K}, meeting_date,
  avg(panel_mean) OVER (ORDER BY meeting_date ASC NULLS FIRST, club_id ASC NULLS FIRST, {_ORDER_KEYS}
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM ds
"""

"""DuckDB statements of the questions about books, for comparison."""

from panelspark.sources.ingest_sql import INGEST_LIBRARY_EXPORTS_SQL, INGEST_MEETING_LOG_SQL

DECADE_RATING_BOX_STATS_SQL = f"""
WITH books AS (
    SELECT book_id, avg(rating) AS v, min(publication_year) AS y FROM ({INGEST_LIBRARY_EXPORTS_SQL})
    GROUP BY book_id HAVING v IS NOT NULL AND y IS NOT NULL
),
ranked AS (SELECT CAST(floor(y / 10.0) * 10 AS BIGINT) AS decade, list(v ORDER BY v) AS vs, count(*) AS n, avg(v) AS mean_value FROM books GROUP BY decade),
places AS (SELECT *, [greatest(1, least(n, n * p + 0.5)) FOR p IN [0.25, 0.5, 0.75]] AS spots FROM ranked),
found AS (SELECT *, [vs[CAST(floor(a) AS INT)] + (a - floor(a)) * (vs[CAST(ceil(a) AS INT)] - vs[CAST(floor(a) AS INT)]) FOR a IN spots] AS q FROM places)
SELECT decade, n, vs[1] AS min_value, q[1] AS q1, q[2] AS median, q[3] AS q3, vs[n] AS max_value, mean_value FROM found
"""

NEXT_READS_SQL = f"""
WITH combined AS ({INGEST_LIBRARY_EXPORTS_SQL}), log AS ({INGEST_MEETING_LOG_SQL}),
books AS (
    SELECT club_id, book_id, count(DISTINCT rater_id) FILTER (shelf = 'to-read') AS n_wanting,
           round(CAST(avg(external_rating) AS DOUBLE), 6) AS external_rating, min((title, author)) AS book,
           bool_or((club_id, lower(title)) IN (SELECT (club_id, lower(title)) FROM log WHERE title IS NOT NULL)) AS seen
    FROM combined GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY n_wanting DESC, external_rating DESC NULLS LAST, book_id) AS position
    FROM books WHERE n_wanting > 0 AND NOT seen
)
SELECT club_id, position, book_id, book[1] AS title, book[2] AS author, n_wanting, external_rating FROM ranked WHERE position <= 10
"""

SIMILAR_CLUBS_SQL = f"""
WITH taste AS (SELECT club_id, book_id, avg(rating) AS v FROM ({INGEST_LIBRARY_EXPORTS_SQL}) WHERE rating IS NOT NULL AND club_id IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT a.club_id, b.club_id AS other_club_id, count(*) AS n_shared, round(corr(a.v, b.v), 6) AS corr
    FROM taste a JOIN taste b ON a.book_id = b.book_id AND a.club_id != b.club_id
    GROUP BY ALL HAVING count(*) >= 10 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v)
)
SELECT club_id, row_number() OVER (PARTITION BY club_id ORDER BY corr DESC, n_shared DESC, other_club_id) AS position, other_club_id, n_shared, corr
FROM pairs QUALIFY position <= 10
"""

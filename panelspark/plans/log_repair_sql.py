"""DuckDB statement of the books that unmatched meetings can have meant: compares every pair with the same author."""

from panelspark.plans.batch_sql import UNMATCHED_MEETINGS_SQL
from panelspark.sources.ingest_sql import INGEST_LIBRARY_EXPORTS_SQL

_SPACE = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_TITLE = f"lower(trim(regexp_replace(title, '{_SPACE}', ' ', 'g')))"
_CUT = rf"regexp_extract({_TITLE}, '^(.*\S)\s*\([^(]*\)$', 1, 's')"
_PLAIN = f"CASE WHEN {_CUT} <> '' THEN {_CUT} ELSE {_TITLE} END"
_AUTHOR = f"lower(trim(regexp_replace(author, '{_SPACE}', ' ', 'g')))"

IDENTIFY_UNMATCHED_SQL = f"""
WITH unmatched AS ({UNMATCHED_MEETINGS_SQL}),
combined AS ({INGEST_LIBRARY_EXPORTS_SQL}),
asked AS (SELECT *, {_AUTHOR} AS a, {_PLAIN} AS t FROM unmatched),
books AS (SELECT DISTINCT book_id, {_AUTHOR} AS a, {_PLAIN} AS t FROM combined),
found AS (
    SELECT club_id, meeting_no, title, author, book_id, min(levenshtein(asked.t, books.t)) AS edits
    FROM asked JOIN books USING (a) WHERE levenshtein(asked.t, books.t) <= 2 GROUP BY ALL
),
ratings AS (SELECT book_id, avg(external_rating) AS external_rating FROM combined GROUP BY book_id),
own AS (SELECT DISTINCT club_id, book_id FROM combined)
SELECT club_id, meeting_no, title, author, book_id, edits, (club_id, book_id) IN (SELECT (club_id, book_id) FROM own) AS in_own_club, external_rating
FROM found JOIN ratings USING (book_id)
"""

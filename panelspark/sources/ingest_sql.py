"""DuckDB SQL that states what the ingest jobs return, row by row.

Used by the tests as an independent statement of each result over the same
tables (registered as views under the table names).  The fragments below
spell the text rules in DuckDB's dialect: Unicode white space, decimal and
whole-number parsing, M/d/yyyy dates; the CTEs are shared with the pivot,
match, pipeline and dashboard statements.
"""

from __future__ import annotations

_WS = r"[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')"


def dec(x: str) -> str:
    t = utrim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def dec_exact(x: str) -> str:
    t = utrim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST({t} AS DECIMAL(38,18)) END)"


def whole(x: str) -> str:
    d = dec(x)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) < 9e18 THEN CAST({d} AS BIGINT) END)"


def blank_null(x: str) -> str:
    return f"NULLIF({x}, '')"


EXPORT_ROWS_CTE = """
ex AS (SELECT DISTINCT ON (source_file, book_id) * FROM library_exports),
files AS (SELECT DISTINCT source_file FROM library_exports),
fmap AS (
  SELECT f.source_file,
         arg_max(struct_pack(club_id := r.club_id, rater_id := r.rater_id, rater_name := r.display_name),
                 length(r.export_file) * 1e13 + r.rater_id) AS r
  FROM files f JOIN raters r ON r.export_file IS NOT NULL AND ends_with(f.source_file, '/' || r.export_file)
  GROUP BY f.source_file
)"""

COMBINED_CTE = EXPORT_ROWS_CTE + f""",
combined AS (
  SELECT (fmap.r).club_id AS club_id, (fmap.r).rater_id AS rater_id, (fmap.r).rater_name AS rater_name, ex.book_id,
         {collapse('ex.title')} AS title, {collapse('ex.author')} AS author,
         CASE WHEN {dec('ex.my_rating')} > 0 THEN {dec('ex.my_rating')} END AS rating,
         {dec('ex.average_rating')} AS external_rating,
         {dec_exact('ex.average_rating')} AS external_exact,
         {whole('ex.original_publication_year')} AS publication_year,
         {whole('ex.number_of_pages')} AS pages,
         ex.exclusive_shelf AS shelf, ex.source_file
  FROM ex JOIN fmap USING (source_file)
)"""

MEETING_LOG_CTE = f"""
log AS (
  SELECT club_id, meeting_no,
         CASE WHEN {utrim('meeting_date')} = '' THEN NULL
              ELSE strptime({utrim('meeting_date')}, '%m/%d/%Y')::DATE END AS meeting_date,
         {blank_null(utrim('book_title'))} AS title,
         {blank_null(utrim('book_author'))} AS author,
         {blank_null(utrim('proposed_by'))} AS proposed_by,
         {blank_null(utrim('location'))} AS location
  FROM (SELECT DISTINCT ON (club_id, meeting_no) * FROM meetings)
)"""

SHEET_CTE = f"""
sheet_rows AS (
  SELECT club_id, {utrim('title')} AS title, {utrim('author')} AS author, rater_name, {dec('rating')} AS rating
  FROM overlay_ratings
),
sheet AS (
  SELECT club_id, lower(title) AS k, rater_name, avg(rating) AS v
  FROM sheet_rows WHERE rating IS NOT NULL GROUP BY ALL
)"""

INGEST_LIBRARY_EXPORTS_SQL = "WITH " + COMBINED_CTE + " SELECT * EXCLUDE (external_exact) FROM combined"

INGEST_READ_SHELF_SQL = f"""
SELECT source_file, book_id, {collapse('title')} AS title, {collapse('author')} AS author,
       CASE WHEN {dec('my_rating')} > 0 THEN {dec('my_rating')} END AS rating,
       average_rating, original_publication_year, number_of_pages
FROM (SELECT DISTINCT ON (source_file, book_id) * FROM library_exports WHERE exclusive_shelf = 'read')
"""

INGEST_MEETING_LOG_SQL = "WITH " + MEETING_LOG_CTE + " SELECT * FROM log"

INGEST_OVERLAY_SQL = "WITH " + SHEET_CTE + " SELECT * FROM sheet_rows"

UNMAPPED_EXPORT_FILES_SQL = "WITH " + EXPORT_ROWS_CTE + """
SELECT source_file, count(*)::BIGINT AS n_rows FROM ex
WHERE source_file NOT IN (SELECT source_file FROM fmap)
GROUP BY source_file
"""

EXPORT_VALIDATION_REPORT_SQL = f"""
SELECT source_file, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE my_rating IS NOT NULL AND {dec('my_rating')} IS NULL)::BIGINT AS bad_rating,
  count(*) FILTER (WHERE my_rating IS NULL OR {dec('my_rating')} <= 0)::BIGINT AS unrated,
  count(*) FILTER (WHERE original_publication_year IS NOT NULL AND {whole('original_publication_year')} IS NULL)::BIGINT AS bad_year,
  count(*) FILTER (WHERE number_of_pages IS NOT NULL AND {whole('number_of_pages')} IS NULL)::BIGINT AS bad_pages,
  count(*) FILTER (WHERE original_publication_year IS NULL)::BIGINT AS missing_year
FROM (SELECT DISTINCT ON (source_file, book_id) * FROM library_exports)
GROUP BY source_file
"""

NORMALISE_TITLES_SQL = f"""
SELECT raw_title, {collapse('raw_title')} AS clean_title, lower({collapse('raw_title')}) AS match_key
FROM (SELECT title AS raw_title FROM library_exports UNION SELECT book_title FROM meetings)
WHERE raw_title IS NOT NULL
"""

RATER_FILE_MAPPING_SQL = """
SELECT export_file, regexp_extract(export_file, '([^/]*)$', 1) AS base_name, rater_id, club_id, display_name
FROM raters WHERE export_file IS NOT NULL
"""

ACTIVE_RATERS_SQL = """
SELECT rater_id, club_id, display_name, list_order, export_file IS NOT NULL AS has_export
FROM raters WHERE active
"""

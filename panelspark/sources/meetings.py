"""Meeting log: one row per (club, meeting number) with a parsed date and trimmed text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelspark.functions.text import blank_to_null, parse_mdy_date, trim_space
from panelspark.tables import ensure_not_empty

MEETING_COLUMNS = ["club_id", "meeting_no", "meeting_date", "title", "author", "proposed_by", "location"]


def ingest_meeting_log(meetings: DataFrame, check_empty: bool = True, strict_dates: bool = True) -> DataFrame:
    """Pick and rename the log fields, parse 'M/d/yyyy' dates, trim text.

    Rows equal in (club_id, meeting_no) are copies and count once (a distinct
    over the picked columns, a hash aggregation).  A
    non-blank date that is not M/d/yyyy fails the job when ``strict_dates``.
    """
    if check_empty:
        ensure_not_empty(meetings, "meeting log")
    rows = meetings.select(
        "club_id", "meeting_no", "meeting_date", "book_title", "book_author", "proposed_by", "location"
    ).distinct()
    return rows.select(
        "club_id",
        "meeting_no",
        parse_mdy_date("meeting_date", strict=strict_dates).alias("meeting_date"),
        blank_to_null(trim_space("book_title")).alias("title"),
        blank_to_null(trim_space("book_author")).alias("author"),
        blank_to_null(trim_space("proposed_by")).alias("proposed_by"),
        blank_to_null(trim_space("location")).alias("location"),
    )

"""Manual rating sheet in long form: (club, title, author, rater name, rating)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelspark.functions.text import parse_decimal, trim_space


def ingest_overlay(sheet: DataFrame) -> DataFrame:
    """Trim title and author; read each rating cell as a number, bad or blank cells null.

    Every input row is kept, repeated rows included (a club may discuss a
    book twice).
    """
    return sheet.select(
        "club_id",
        trim_space("title").alias("title"),
        trim_space("author").alias("author"),
        "rater_name",
        parse_decimal("rating").alias("rating"),
    )

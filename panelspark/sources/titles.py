"""Raw titles of exports and meeting logs with their normalised form and match key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import collapse_space, match_key


def normalise_titles(exports: DataFrame, meetings: DataFrame) -> DataFrame:
    raw = (
        exports.select(F.col("title").alias("raw_title"))
        .unionByName(meetings.select(F.col("book_title").alias("raw_title")))
        .filter(F.col("raw_title").isNotNull())
        .distinct()
    )
    clean = collapse_space("raw_title")
    return raw.select("raw_title", clean.alias("clean_title"), match_key(clean).alias("match_key"))

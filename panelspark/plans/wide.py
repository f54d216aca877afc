"""The processed table with one rating column per registered rater, for spreadsheets.

Clubs have different raters, so a common table holds each club's columns as two lists of equal length; the files
written per club have real columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.csv_files import csv_line, write_files

MEETING_AND_ITEM = ["club_id", "meeting_no", "meeting_date", "title", "author", "proposed_by", "location",
                    "title_right", "author_right", "publication_year", "external_rating", "pages"]


def wide_rows(processed: DataFrame, raters: DataFrame) -> DataFrame:
    """Processed rows with ``rater_columns``, the names registered in the club by list order, and ``rater_ratings``, the row's value for each.

    Two raters of one name give two places with the same value; names outside the registry get none.  A club without raters has empty lists.
    """
    entry = F.struct("list_order", "rater_id", "display_name")
    names = raters.groupBy("club_id").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["display_name"]).alias("rater_columns"))
    rows = processed.join(names, "club_id", "left").withColumn("rater_columns", F.coalesce("rater_columns", F.array().cast("array<string>")))
    values = F.transform("rater_columns", lambda name: F.try_element_at("ratings", name))
    return rows.select(*MEETING_AND_ITEM, "rater_columns", values.alias("rater_ratings"), "panel_mean")


def write_club_files(rows: DataFrame, root: str) -> None:
    """One CSV file ``club_<id>.csv`` for each club of :func:`wide_rows`, with a column per rater, its lines by meeting date, undated ones first."""
    path = F.concat(F.lit("club_"), F.col("club_id").cast("string"), F.lit(".csv")).alias("path")
    header = F.concat(F.array(*map(F.lit, MEETING_AND_ITEM)), F.col("rater_columns"), F.array(F.lit("panel_mean")))
    fields = F.concat(F.array(*[F.col(c).cast("string") for c in MEETING_AND_ITEM]), F.col("rater_ratings").cast("array<string>"), F.array(F.col("panel_mean").cast("string")))
    order = ["meeting_date", "meeting_no", "title_right", "author_right", "publication_year"]
    heads = rows.groupBy("club_id").agg(F.first("rater_columns").alias("rater_columns")).select(path, F.lit(0).alias("part"), csv_line(header).alias("line"))
    lines = rows.select(path, F.lit(1).alias("part"), csv_line(fields).alias("line"), *order)
    write_files(heads.unionByName(lines, allowMissingColumns=True), root, ["part", *[F.col(c).asc_nulls_first() for c in order]])

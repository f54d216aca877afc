"""Rater registry views and per-club registry summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rater_file_mapping(raters: DataFrame) -> DataFrame:
    """Each registered export file with its rater and club; base_name is the part after the last '/'."""
    return raters.filter(F.col("export_file").isNotNull()).select(
        "export_file",
        F.regexp_extract("export_file", r"([^/]*)$", 1).alias("base_name"),
        "rater_id",
        "club_id",
        "display_name",
    )


def active_raters(raters: DataFrame) -> DataFrame:
    """Active raters in registry order, with or without an export file."""
    return (
        raters.filter(F.col("active"))
        .select(
            "rater_id",
            "club_id",
            "display_name",
            "list_order",
            F.col("export_file").isNotNull().alias("has_export"),
        )
        .orderBy("club_id", "list_order", "rater_id")
    )


def club_roster(raters: DataFrame) -> DataFrame:
    """One row per club: its registered names in registry order and how many there are.

    ``names`` is sorted by (list_order, display_name); ``orders`` is aligned with it.
    The roster of a club is as large as the club, so the table is a small
    dimension joined to row-level data by ``club_id``.
    """
    entry = F.struct(F.col("list_order"), F.col("display_name"))
    return (
        raters.groupBy("club_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("_roster"), F.count(F.lit(1)).alias("n_registered"))
        .select(
            "club_id",
            F.transform("_roster", lambda e: e["display_name"]).alias("names"),
            F.transform("_roster", lambda e: e["list_order"]).alias("orders"),
            "n_registered",
        )
    )

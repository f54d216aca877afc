"""Merging the manual rating sheet into matched meeting rows.

The sheet is reduced to one mean per (club, lower-cased title, rater name)
over its non-null cells, then to one sorted map per (club, lower-cased
title).  Each processed row joins its club/title map and merges it with the
item's own map: the item's value wins, sheet values fill only absent raters,
sheet-only names are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import match_key
from panelspark.operators.pivot import sorted_map



def empty_ratings() -> Column:
    return F.create_map().cast("map<string,double>")


def sheet_means(sheet: DataFrame) -> DataFrame:
    """Mean of non-null sheet cells per (club_id, _key, rater_name)."""
    return (
        sheet.filter(F.col("rating").isNotNull())
        .groupBy("club_id", match_key("title").alias("_key"), "rater_name")
        .agg(F.avg("rating").alias("sheet_rating"))
    )


def sheet_maps(sheet: DataFrame) -> DataFrame:
    """One sorted map of sheet means per (club_id, _key)."""
    entry = F.struct(F.col("rater_name").alias("key"), F.col("sheet_rating").alias("value"))
    return sheet_means(sheet).groupBy("club_id", "_key").agg(sorted_map(F.collect_list(entry)).alias("_sheet"))


def merge_maps(base: Column, sheet: Column) -> Column:
    """Union of the two maps; where both have a name, the base value wins."""
    merged = F.map_zip_with(
        F.coalesce(base, empty_ratings()),
        F.coalesce(sheet, empty_ratings()),
        lambda k, v1, v2: F.coalesce(v1, v2),
    )
    return sorted_map(F.map_entries(F.map_filter(merged, lambda k, v: v.isNotNull())))


def attach_sheet(rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add the sheet map (``_sheet``) of each row's club and lower-cased meeting title."""
    keyed = rows.withColumn("_key", match_key("title"))
    return keyed.join(sheet_maps(sheet), ["club_id", "_key"], "left").drop("_key")


def registered_values(ratings: Column, names: Column) -> Column:
    """The map values whose name is in ``names``."""
    return F.transform(
        F.filter(F.map_entries(ratings), lambda e: F.array_contains(F.coalesce(names, F.array().cast("array<string>")), e["key"])),
        lambda e: e["value"],
    )


def mean_of(values: Column) -> Column:
    """Mean of an array of doubles; null when it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def registered_mean(ratings: Column, names: Column) -> Column:
    """Mean of the map values whose name is in ``names``; null when there is none."""
    return mean_of(registered_values(ratings, names))



def sheet_origin(merged: DataFrame) -> DataFrame:
    """Long form of the merged ratings: one row per (processed row, rater) with a value.

    ``merged`` carries the item's own map in ``_item_ratings``; ``from_sheet``
    is true when the item had no value for that rater, so the value came
    from the sheet.
    """
    keys = ["club_id", "meeting_no", "title_right", "author_right", "publication_year"]
    long = merged.select(*keys, "_item_ratings", F.explode("ratings").alias("rater_name", "rating"))
    from_sheet = F.coalesce(F.col("_item_ratings"), empty_ratings())[F.col("rater_name")].isNull()
    return long.select(*keys, "rater_name", "rating", from_sheet.alias("from_sheet"))

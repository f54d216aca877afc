"""Long rating rows to one row per club item with a map of rater means.

An item is (club_id, title, author, publication_year).  Rows are first
hash-partitioned by the item key; the per-(item, rater) and per-item
aggregations then reuse that partitioning, so the whole pivot costs one
shuffle.  The rater columns are a map (stable schema whatever the raters);
:func:`to_wide` turns it into one column per rater for an explicit list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_KEY = ["club_id", "title", "author", "publication_year"]

# External ratings are short decimal texts; summing them as decimals makes the
# edition mean exact (then rounded once to a double), so a mean such as 3.875
# does not drift to 3.8749999 and flip later 2-decimal rounding.
EXACT_DECIMAL = "decimal(38,18)"


def sorted_map(entries: Column) -> Column:
    """Map from an array of (key, value) structs, keys in sorted order."""
    return F.map_from_entries(F.sort_array(entries))


def pivot_ratings(combined: DataFrame) -> DataFrame:
    """Items with edition-averaged external rating and pages, rater means and panel mean."""
    per_rater = (
        combined.repartition(*ITEM_KEY)
        .groupBy(*ITEM_KEY, "rater_name")
        .agg(
            F.sum(F.col("external_rating").try_cast(EXACT_DECIMAL)).alias("_ext_sum"),
            F.count("external_rating").alias("_ext_n"),
            F.sum("pages").alias("_pg_sum"),
            F.count("pages").alias("_pg_n"),
            F.avg("rating").alias("_mean"),
        )
    )
    entry = F.when(F.col("_mean").isNotNull(), F.struct(F.col("rater_name").alias("key"), F.col("_mean").alias("value")))
    items = per_rater.groupBy(*ITEM_KEY).agg(
        F.try_divide(F.sum("_ext_sum"), F.sum("_ext_n")).cast("double").alias("external_rating"),
        F.try_divide(F.sum("_pg_sum").cast("double"), F.sum("_pg_n")).alias("pages"),
        sorted_map(F.collect_list(entry)).alias("ratings"),
        F.avg("_mean").alias("panel_mean"),
    )
    return items.select(
        *ITEM_KEY,
        "external_rating",
        "pages",
        "ratings",
        F.size("ratings").cast("bigint").alias("n_raters"),
        "panel_mean",
    )


def to_wide(df: DataFrame, raters: list[str], map_col: str = "ratings") -> DataFrame:
    """One double column per listed rater name from the ratings map (explicit list, stable schema)."""
    return df.select("*", *[F.col(map_col)[name].alias(name) for name in raters]).drop(map_col)


def to_long(df: DataFrame, keys: list[str], map_col: str = "ratings") -> DataFrame:
    """One row per (row, map entry): the reverse of :func:`to_wide`."""
    return df.select(*keys, F.explode(map_col).alias("rater_name", "rating"))

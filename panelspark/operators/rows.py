"""Per-row statistics over the registered raters' entries of a ratings map.

A processed row carries ``ratings`` (rater name -> value).  Most questions
use only the entries whose name is a registered rater of the row's club;
the club roster (one small row per club) is joined once and the statistics
are array expressions evaluated in place, with no shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.sources.registry import club_roster



def empty_names() -> Column:
    return F.array().cast("array<string>")


def with_roster(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Add ``_names``/``_orders`` (club's registered names in registry order) and ``_n_registered``."""
    roster = club_roster(raters).select(
        "club_id",
        F.col("names").alias("_names"),
        F.col("orders").alias("_orders"),
        F.col("n_registered").alias("_n_registered"),
    )
    joined = rows.join(roster, "club_id", "left")
    return joined.select(
        *rows.columns,
        F.coalesce("_names", empty_names()).alias("_names"),
        F.coalesce("_orders", F.array().cast("array<int>")).alias("_orders"),
        F.coalesce("_n_registered", F.lit(0)).cast("bigint").alias("_n_registered"),
    )


def registered_values(ratings: Column, names: Column, skip_zero: bool = False) -> Column:
    """Values of the entries whose name is registered (optionally skipping zeros)."""
    def keep(e):
        cond = F.array_contains(names, e["key"]) & e["value"].isNotNull()
        return cond & (e["value"] != 0) if skip_zero else cond

    return F.transform(F.filter(F.map_entries(ratings), keep), lambda e: e["value"])


def with_values(rows: DataFrame, raters: DataFrame, skip_zero: bool = False, name: str = "_vals") -> DataFrame:
    """Rows with the club roster and their registered raters' values in column ``name``.

    The values are computed once per row into a column, so statistics that
    read them several times do not re-evaluate the array expression.
    """
    r = with_roster(rows, raters)
    return r.select("*", registered_values(F.col("ratings"), F.col("_names"), skip_zero).alias(name))


def array_mean(values: Column) -> Column:
    n = F.size(values)
    return F.when(n > 0, F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / n)


def array_std(values: Column) -> Column:
    """Sample standard deviation (divisor n-1); null for fewer than two values.

    Uses (n*sum(x^2) - sum(x)^2) / (n*(n-1)) over the sorted values: for
    ratings (few significant bits) both sums are exact, so equal spreads give
    bit-equal results whatever the values' order or offset, and ties between
    rows are decided by the row key rather than by rounding noise.
    """
    n = F.size(values)
    # Both sums come from one pass, so the values are sorted once.
    var = F.aggregate(
        F.sort_array(values),
        F.struct(F.lit(0.0).alias("s1"), F.lit(0.0).alias("s2")),
        lambda a, x: F.struct((a["s1"] + x).alias("s1"), (a["s2"] + x * x).alias("s2")),
        lambda a: (n * a["s2"] - a["s1"] * a["s1"]) / (n * (n - 1)),
    )
    equal = F.array_min(values) == F.array_max(values)
    return F.when(n >= 2, F.when(equal, 0.0).otherwise(F.sqrt(F.greatest(var, F.lit(0.0)))))


def array_spread(values: Column) -> Column:
    """max - min; null when empty."""
    return F.when(F.size(values) > 0, F.array_max(values) - F.array_min(values))


def stats_by_rater(rows: DataFrame, raters: DataFrame, *stats: Column, skip_zero: bool = False) -> DataFrame:
    """``stats`` over the ``rating`` entries of each registered rater: club_id, rater_name, the stats and list_order.

    Entries are aggregated by (club, rater) before the registry is joined, so
    partial sums leave each task, and a club holding most rows is no single join task.
    """
    entries = rows.select("club_id", F.explode("ratings").alias("rater_name", "rating"))
    rated = F.col("rating").isNotNull()
    per_rater = entries.filter(rated & (F.col("rating") != 0) if skip_zero else rated).groupBy("club_id", "rater_name").agg(*stats)
    names = raters.groupBy("club_id", F.col("display_name").alias("rater_name")).agg(F.min("list_order").alias("list_order"))
    return per_rater.join(names, ["club_id", "rater_name"])

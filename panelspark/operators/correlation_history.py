"""Rater correlations as they stood at the end of each year, from sums that can be added up.

Every year leaves one small row of sums per rater and per pair of raters.  A correlation over several years needs their totals only, so a new
year is added without reading earlier meetings again, and a changed club replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.correlation import _pairs

PAIR = ["club_id", "rater_1", "rater_2"]
_SUMS = ["n", "x", "y", "xx", "yy", "xy"]


def yearly_sums(rows: DataFrame, raters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number of ratings per club, year and registered rater, and the sums that a correlation needs per club, year and pair of raters who rated the same rows."""
    names = raters.groupBy("club_id").agg(F.array_sort(F.collect_list(F.struct("list_order", F.col("display_name").alias("name")))).alias("_names"))
    held = F.filter(F.transform("_names", lambda e: F.struct(e["list_order"].alias("place"), e["name"].alias("name"), F.col("ratings")[e["name"]].alias("v"))), lambda e: e["v"].isNotNull())
    present = rows.join(names, "club_id").select("club_id", F.year("meeting_date").alias("year"), held.alias("held"))
    counts = present.select("club_id", "year", F.explode("held").alias("e")).groupBy("club_id", "year", "e.place", "e.name").agg(F.count("*").alias("n"))
    both = F.explode(_pairs(F.col("held"), lambda a, b: F.struct(a["name"].alias("rater_1"), b["name"].alias("rater_2"), a["v"].alias("x"), b["v"].alias("y"))))
    pairs = present.select("club_id", "year", both.alias("p")).select("club_id", "year", "p.*")
    sums = pairs.groupBy("club_id", "year", "rater_1", "rater_2").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("y") * F.col("y")).alias("yy"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), *[f(c).alias(f"{name}_{c}") for c in "xy" for name, f in (("min", F.min), ("max", F.max))]
    ).withColumnsRenamed({"sx": "x", "sy": "y"})
    return counts, sums


def correlation_history(years: DataFrame, counts: DataFrame, sums: DataFrame, min_ratings: int = 5, min_shared: int = 3, digits: int = 6) -> DataFrame:
    """Every pair's correlation at the end of each of its club's ``years`` (``club_id``, ``year``), over all rows up to then.

    A pair appears once both raters have ``min_ratings`` ratings; without ``min_shared`` common rows or two different values on both sides its value is 0.
    """
    def so_far(*keys: str) -> Window:
        return Window.partitionBy("club_id", *keys).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    raters = counts.select("club_id", "place", "name").distinct().join(years, "club_id").join(counts, ["club_id", "year", "place", "name"], "left")
    raters = raters.withColumn("total", F.sum("n").over(so_far("place", "name"))).where(F.col("total") >= min_ratings)
    eligible = raters.groupBy("club_id", "year").agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("held"))
    pair = F.explode(_pairs(F.col("held"), lambda a, b: F.struct(a["name"].alias("rater_1"), b["name"].alias("rater_2"))))
    eligible = eligible.select("club_id", "year", pair.alias("p")).select("club_id", "year", "p.*")

    totals = sums.select(*PAIR).distinct().join(years, "club_id").join(sums, [*PAIR, "year"], "left")
    window = so_far("rater_1", "rater_2")
    low_high = [f(f"{name}_{c}").over(window).alias(f"{name}_{c}") for c in "xy" for name, f in (("min", F.min), ("max", F.max))]
    totals = totals.select(*PAIR, "year", *[F.sum(c).over(window).alias(c) for c in _SUMS], *low_high)

    n, x, y = F.col("n"), F.col("x"), F.col("y")
    found = eligible.join(totals, [*PAIR, "year"], "left")
    computed = F.coalesce((n >= min_shared) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y")), F.lit(False))
    spread = F.sqrt((n * F.col("xx") - x * x) * (n * F.col("yy") - y * y))
    corr = F.when(computed, F.coalesce(F.try_divide(n * F.col("xy") - x * y, spread), F.lit(0.0))).otherwise(0.0)
    return found.select("club_id", "year", "rater_1", "rater_2", F.coalesce(n, F.lit(0)).cast("long").alias("n_shared"), computed.alias("computed"), F.round(corr, digits).alias("corr"))

"""Exact quartiles of groups of any size, from positions in a sorted table instead of a buffer per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.ordering import rank_in_groups

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """Number, smallest, quartiles, largest and mean of each group's values; ``key`` tells equal values apart.

    A quartile stands at place n * p + 0.5 of the sorted values (Hazen's rule), between two places by linear interpolation.
    Null values are left out.
    """
    rows = rows.where(F.col(value).isNotNull()).select(group, F.col(value).alias("value"), F.col(key).alias("key"))
    totals = rows.groupBy(F.col(group).alias("_group")).agg(
        F.count("*").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))
    ranked = rank_in_groups(rows, [group], [F.asc("value"), F.asc("key")], "place").select(group, "value", "place")
    joined = ranked.join(totals, F.col(group).eqNullSafe(F.col("_group")))

    def share(p: float) -> F.Column:
        """How much of the value at this row's place the quartile takes."""
        at = F.least(F.greatest(F.col("n") * p + 0.5, F.lit(1.0)), F.col("n").cast("double"))
        return F.greatest(1 - F.abs(F.col("place") - at), F.lit(0.0))

    near = joined.where(F.greatest(*[share(p) for p in QUARTILES.values()]) > 0)
    quartiles = [F.sum(F.col("value") * share(p)).alias(name) for name, p in QUARTILES.items()]
    return near.groupBy(group, "n", "min_value", "max_value", "mean_value").agg(*quartiles).select(group, "n", "min_value", *QUARTILES, "max_value", "mean_value")

"""Connected components of a link table, computed by joins and aggregations that never hold a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialise


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable id of every id that has a link: columns ``id`` and ``component``.

    ``links`` holds two long columns ``a`` and ``b``; nulls, self-links and
    repeated links change nothing.  Alternates two star contractions: each id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  Rounds
    grow with the logarithm of the longest chain.  Every round is written
    to the checkpoint folder, so a lost executor costs one round at most.
    ``links`` is read several times, so it should be a written table.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct()
        )
        edges = materialise(small)
        if _flat(edges):
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    tops = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(tops.withColumn("component", F.col("id")))


def _flat(edges: DataFrame) -> bool:
    """Whether every link ends at its component: each id has one link or is a component, never both."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least")).where("up > 1 or up = 1 and least = 0").isEmpty()

"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.columns import packed
from panelspark.session import materialise

GROUP_ROWS = 32
MADE = ("size", "source_size", "target", "copies")
_SETTLED = 1e-12


def source_targets(docs: DataFrame, source: str, size: str, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """One row per source: ``source``, ``n_docs``, ``source_size`` and ``target``.

    Sources take the ``weights`` in turn by code point, null last, and share
    ``share`` times all sizes.  No target passes ``limit`` times its source's size: what is
    over goes to the others by weight.  The sources that reach their limit
    first are those with the least room per weight.  In that order the words left
    per weight left rise while sources stay at their limit and fall after, so their
    maximum is the level that all others get.  The windows here hold one row per source.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_docs"), F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    open_total = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", limit * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", open_total / open_weight)
        .withColumn("target", F.least(F.col("most"), F.col("weight") * F.max("level").over(everything)))
        .select("source", "n_docs", "source_size", "target")
    )


def _draw(a: Column, b: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on both rows' hashes alone, so reruns agree."""
    return F.pmod(F.xxhash64(a, b, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _large_first(a: Column, b: Column) -> Column:
    """The largest rows first, so that rows of like size meet; equal sizes by hash, so that reruns agree."""
    return F.when(a["s"] > b["s"], -1).when(a["s"] < b["s"], 1).when(a["h"] < b["h"], -1).when(a["h"] > b["h"], 1).otherwise(0)


def _settle_group(items: Column, seed: int) -> Column:
    """Pairwise transfers within one group of rows.

    The row in hand meets each next row; words move between the two until the
    chance of one is 0 or 1, in either direction with the odds that keep both
    expectations.  Gives the settled rows and the place and chance of the one left in hand.
    """
    state = "struct<i:int,p:double,done:array<struct<i:int,take:int>>>"

    def settled(p: Column) -> Column:
        return (p <= _SETTLED) | (p >= 1 - _SETTLED)

    def taken(i: Column, p: Column) -> Column:
        return F.struct(i.alias("i"), F.round(p).cast("int").alias("take"))

    def meet(hand: Column, k: Column) -> Column:
        a, b = F.get(items, hand["i"]), F.get(items, k)
        a_free, a_held = (1 - hand["p"]) * a["s"], hand["p"] * a["s"]
        b_free, b_held = (1 - b["p"]) * b["s"], b["p"] * b["s"]
        to_a, to_b = F.least(a_free, b_held), F.least(a_held, b_free)
        a_gains = _draw(a["h"], b["h"], seed) * (to_a + to_b) < to_b
        after = F.struct(
            F.when(a_gains, F.when(a_free <= b_held, 1.0).otherwise(hand["p"] + to_a / a["s"]))
            .otherwise(F.when(a_held <= b_free, 0.0).otherwise(hand["p"] - to_b / a["s"])).alias("a"),
            F.when(a_gains, F.when(b_held <= a_free, 0.0).otherwise(b["p"] - to_a / b["s"]))
            .otherwise(F.when(b_free <= a_held, 1.0).otherwise(b["p"] + to_b / b["s"])).alias("b"),
        )

        def next_hand(p: Column) -> Column:
            a_done, b_done = taken(hand["i"], p["a"]), taken(k, p["b"])
            return (
                F.when(settled(p["a"]) & settled(p["b"]), F.struct(F.lit(-1).alias("i"), F.lit(0.0).alias("p"), F.concat(hand["done"], F.array(a_done, b_done)).alias("done")))
                .when(settled(p["a"]), F.struct(k.alias("i"), p["b"].alias("p"), F.concat(hand["done"], F.array(a_done)).alias("done")))
                .otherwise(F.struct(hand["i"].alias("i"), p["a"].alias("p"), F.concat(hand["done"], F.array(b_done)).alias("done")))
            )

        first = F.struct(k.alias("i"), b["p"].alias("p"), hand["done"].alias("done"))
        return F.when(hand["i"] < 0, first).otherwise(F.get(F.transform(F.array(after), next_hand), F.lit(0))).cast(state)

    start = F.struct(F.lit(-1).alias("i"), F.lit(0.0).alias("p"), F.array().cast("array<struct<i:int,take:int>>").alias("done")).cast(state)
    return F.aggregate(F.sequence(F.lit(0), F.size(items) - 1), start, meet)


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, limit: float = 2.0, seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with its ``size``, ``source_size``, ``target`` and how many ``copies`` the mix takes.

    A source's rows all have the same expected number of copies, its target
    over its size.  The whole part is taken as it is; the fractions are
    settled by pivotal rounding, which moves expected words from one row to
    another, so a source's total misses its target by half of one row's size at
    most.  Rows meet in groups of about 32, and what is left in hand of each group
    meets again, level by level: a source that holds most rows is spread over many tasks.

    Null sizes count as 0; rows of size 0 get no copy.  A null source is a source of
    its own.  Repeated rows count one by one.  An empty table gives an empty result.  Columns of ``docs`` named
    like one of the four added ones are replaced.
    """
    rows = docs.select(F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.col(source).alias("source"), F.col(key).alias("key"), packed(docs, MADE).alias("row"))
    rows = materialise(rows)
    targets = materialise(source_targets(rows, "source", "size", weights, share, limit))
    t = targets.select(F.col("source").alias("t_source"), "n_docs", "source_size", "target")
    fraction = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(fraction + _SETTLED)
    rows = rows.join(t, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.xxhash64("key", "source", "size", F.lit(seed)).alias("h"),
        F.col("size").cast("double").alias("s"),
        F.when(F.col("size") > 0, F.greatest(fraction - whole, F.lit(0.0))).otherwise(0.0).alias("p"),
        F.when(F.col("size") > 0, whole).otherwise(0).cast("int").alias("whole"),
        F.ceil(F.col("n_docs") / GROUP_ROWS).alias("groups"),
        "source", F.struct("row", "size", "source_size", "target").alias("row"),
    )
    result = rows.where(F.col("p") <= _SETTLED).select("row", F.col("whole").alias("copies"))
    open_rows = rows.where(F.col("p") > _SETTLED)
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(most, 2), GROUP_ROWS)) + 1)
    for level in range(levels):
        item = F.struct("h", "s", "p", "whole", "row")
        met = (
            open_rows.groupBy("source", "groups", F.pmod(F.xxhash64("h", F.lit(level)), F.col("groups")).alias("group"))
            .agg(F.array_sort(F.collect_list(item), _large_first).alias("items"))
            .withColumn("state", _settle_group(F.col("items"), seed))
        )
        met = materialise(met.select(
            "source", F.when(F.col("groups") == 1, 0).otherwise(F.ceil(F.col("groups") / GROUP_ROWS)).alias("groups"),
            F.transform("state.done", lambda d: F.struct(F.get("items", d["i"])["row"].alias("row"), (F.get("items", d["i"])["whole"] + d["take"]).alias("copies"))).alias("done"),
            F.get("items", F.col("state.i")).alias("left"), F.col("state.p").alias("p"),
        ))
        result = result.unionByName(met.select(F.inline("done")))
        left = met.where("left is not null")
        # The last row in hand of a source goes to the nearer whole number.
        result = result.unionByName(left.where("groups = 0").select("left.row", (F.col("left.whole") + F.round("p").cast("int")).alias("copies")))
        open_rows = left.where("groups > 0").select("left.h", "left.s", "p", "left.whole", "groups", "source", "left.row")
    return result.select("row.row.*", "row.size", "row.source_size", "row.target", "copies")

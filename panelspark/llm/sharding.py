"""Sharding a table into parts of near equal bytes by histogram sort."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.llm.columns import packed
from panelspark.session import materialise

MADE = ("shard", "slot")
MOST_PROBES = 1 << 20
GROUP_BITS = 24
RANGE_BYTES = 32 << 20
MOST_RANGES = 100_000


def _bucket(bounds: np.ndarray):
    """Number of ``bounds`` at or below a key, for a column of keys."""
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    return F.pandas_udf(place, T.IntegerType())


def _probes(low: int, high: int, n: int) -> list[int]:
    """Keys that part an interval evenly; between groups of equal texts while it spans several, else inside the one group."""
    first, last = (low >> GROUP_BITS) + 1, (high - 1) >> GROUP_BITS
    if last >= first:
        step = max(1, (last - first + 1) // n)
        return [g << GROUP_BITS for g in range(first, last + 1, step)]
    step = max(1, (high - low) // (n + 1))
    return list(range(low + step, high, step))


def splitters(keys: DataFrame, total: int, n_ranges: int, tolerance: float) -> tuple[list[int], list[int]]:
    """Keys that cut the table into ``n_ranges`` of near equal bytes, and the exact number of rows below each.

    ``keys`` holds ``key`` and ``size``.  Each round counts the exact bytes and rows
    between all probes in one aggregation, keeps for every cut the interval that its
    byte target falls in, and puts the next probes there, until a known key is within ``tolerance`` bytes of it.
    """
    per_cut = max(8, min(256, MOST_PROBES // n_ranges))
    ends = (-(1 << 63), 0, 0), ((1 << 63) - 1, total, None)
    spans = {i: ends for i in range(1, n_ranges)}
    found: dict[int, tuple[int, int, int]] = {}
    while spans:
        probes = sorted({p for low, high in {(a[0], b[0]) for a, b in spans.values()} for p in _probes(low, high, per_cut)})
        counted = {r["b"]: (r["bytes"], r["n"]) for r in keys.groupBy(_bucket(np.array(probes, np.int64))("key").alias("b")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        known, size, rows = [], 0, 0
        for i, p in enumerate(probes):
            size, rows = size + counted.get(i, (0, 0))[0], rows + counted.get(i, (0, 0))[1]
            known.append((p, size, rows))
        sizes = [k[1] for k in known]
        for i, (low, high) in list(spans.items()):
            target = total * i / n_ranges
            at = int(np.searchsorted(sizes, target, side="right"))
            below = max(known[at - 1] if at else low, low)
            above = min(known[at] if at < len(known) else high, high, key=lambda k: k[0])
            best = min((below, above), key=lambda k: abs(k[1] - target)) if above[2] is not None else below
            if abs(best[1] - target) <= tolerance or above[0] - below[0] <= 1:
                found[i] = best
                del spans[i]
            else:
                spans[i] = below, above
    cuts = [found[i] for i in range(1, n_ranges)]
    return [c[0] for c in cuts], [c[2] for c in cuts]


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, text: str = "text", key: str = "doc_id", tolerance: float = 0.002) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (0 to ``n_shards`` - 1) and its ``slot`` in it (from 0, without gaps).

    A row's size is its text's UTF-8 bytes plus 1.  Shards differ from the mean by ``tolerance`` of it, or by one
    row's size where that is more.  Rows lie in the order of a key: the text's hash,
    then the id's, so equal texts lie side by side.  A group of copies stays in one shard where the
    tolerance allows it and is cut between two ids otherwise, so no text can fill a shard.  The cuts come from exact counts over
    all rows; the rows themselves are exchanged once, into ranges of bounded bytes.

    A null text counts as empty.  Rows equal in text and id stay together, in any order.  An empty table
    gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    group = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), GROUP_BITS), GROUP_BITS)
    sort_key = group.bitwiseOR(F.xxhash64(key).bitwiseAND(F.lit((1 << GROUP_BITS) - 1)))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keys = materialise(docs.select(sort_key.alias("key"), size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = min(max(1, math.ceil(total / n_shards / RANGE_BYTES)), max(1, MOST_RANGES // n_shards))
    n_ranges = n_shards * per_shard
    cuts, rows_below = splitters(keys, total, n_ranges, tolerance * total / n_shards)
    bounds = np.array(cuts, np.int64)
    first = np.array([0, *rows_below], np.int64)
    first -= first[np.arange(n_ranges) // per_shard * per_shard]

    @F.pandas_udf("range int, shard int, before long")
    def place(keys: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(bounds, keys.to_numpy(), side="right")
        return pd.DataFrame({"range": at.astype(np.int32), "shard": (at // per_shard).astype(np.int32), "before": first[at]})

    from pyspark.sql import Window

    in_range = Window.partitionBy("at.range").orderBy("key", "id")
    return (
        docs.select(packed(docs, MADE).alias("row"), sort_key.alias("key"), F.col(key).alias("id"))
        .withColumn("at", place("key"))
        .select("row.*", F.col("at.shard").alias("shard"), (F.col("at.before") + F.row_number().over(in_range) - 1).alias("slot"))
    )

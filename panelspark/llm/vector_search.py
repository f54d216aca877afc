"""Exact top-k search by inner product with MaxScore."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.session import materialise

SHARD_ROWS = 2048
QUERY_ROWS = 256
LANE_SHARDS = 32
LEAST_LANES = 64
PROBE_TERMS = 8


def _blocks(vectors: DataFrame, n: int, terms: int, packed: np.dtype) -> DataFrame:
    """Vectors packed into ``n`` blocks by their id's hash: ids, and the weights term by term."""
    def pack(group: pa.Table) -> pa.Table:
        values = np.zeros((terms, group.num_rows), packed)
        for i, v in enumerate(group.column("v").to_pylist()):
            values[:len(v), i] = v
        ids = np.asarray(group.column("id").to_numpy(), np.int64)
        return pa.table({"block": group.column("block")[:1], "ids": pa.array([ids.tobytes()], pa.binary()), "weights": pa.array([values.tobytes()], pa.binary())})

    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)))
    return placed.groupBy("block").applyInArrow(pack, "block long, ids binary, weights binary")


def best_in_shard(query: np.ndarray, own: int, ids: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the rows of a shard that can be among the ``k`` best for a query.

    ``weights`` holds the shard's postings, a row for each term; ``low`` and ``high`` bound each term's weights.  ``least`` is a score
    that ``k`` rows are known to reach.  The terms with the largest ranges are essential: a row
    that has the least weight in all of them can't reach ``least`` with the rest.  Their postings are
    traversed for all rows; the other terms are probed, a few at a time, only for rows whose bound is still competitive.
    """
    most, worst = np.maximum(query * low, query * high), np.minimum(query * low, query * high)
    order = np.argsort(worst - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    floor = np.append(0, np.cumsum(worst[order]))
    essential = len(order)
    if least is not None:
        essential = int(np.argmax(floor + rest < least)) if (floor + rest < least).any() else len(order)
    rows = np.flatnonzero(ids != own)
    score = query[order[:essential]] @ weights[order[:essential]]
    score = score[rows]
    at = essential
    while True:
        if least is not None:
            live = score + rest[at] >= least
            rows, score = rows[live], score[live]
        if at == len(order) or not len(rows):
            break
        terms = order[at:at + PROBE_TERMS]
        score = score + query[terms] @ weights[np.ix_(terms, rows)]
        at += len(terms)
    if len(rows) > k:
        first = np.lexsort((ids[rows], -score))[:k]
        rows, score = rows[first], score[first]
    return rows, score


def best_of_block(query_ids: np.ndarray, asked: np.ndarray, shards: list[tuple[np.ndarray, ...]], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of some shards for each query; what one shard gives bounds the search in the next."""
    out: list[list[np.ndarray]] = [[], [], []]
    for own, query in zip(query_ids.tolist(), asked):
        best, scores = np.empty(0, np.int64), np.empty(0, asked.dtype)
        for ids, weights, low, high in shards:
            rows, score = best_in_shard(query, own, ids, weights, low, high, k, scores.min() if len(scores) == k else None)
            best, scores = np.append(best, ids[rows]), np.append(scores, score)
            first = np.lexsort((best, -scores))[:k]
            best, scores = best[first], scores[first]
        for column, values in zip(out, (np.full(len(best), own), best, scores.astype(np.int64))):
            column.append(values)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in out], ["query_id", "id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query by integer inner product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both tables hold ``id`` and ``v``, an array of whole numbers whose places are the terms; missing places count as 0.  A query
    never finds its own id.  Ties go to the smaller id.  Rows without an id or with a null in their array take no part; repeated rows count as one.

    The vectors lie in shards of about two thousand, some of which form a lane.  Blocks of queries visit every lane, one task searches a lane's
    shards one after the other, and the lanes' best rows are merged by query.  Nothing is broadcast, and a task holds one lane and one block.  Scores must fit in 63 bits.
    """
    small_batches(vectors.sparkSession)
    complete = F.col("id").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False))
    vectors, queries = (materialise(t.where(complete).select("id", "v").dropDuplicates(["id"])) for t in (vectors, queries))
    stats = [F.count("*"), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))]
    (n, terms, *ends), (n_queries, query_terms, *query_ends) = (t.agg(*stats).first() for t in (vectors, queries))
    terms = max(terms or 0, query_terms or 0, 1)
    largest, largest_asked = (max(-(low or 0), high or 0) for low, high in (ends, query_ends))
    packed = next(t for t in (np.int8, np.int16, np.int32, np.int64) if max(largest, largest_asked) <= np.iinfo(t).max or t is np.int64)
    # Doubles hold all sums exactly below 2 ** 53, and their products are much faster.
    kind = np.float64 if terms * largest * largest_asked < 1 << 53 else np.int64
    n_shards, n_blocks = math.ceil(max(n, 1) / SHARD_ROWS), math.ceil(max(n_queries, 1) / QUERY_ROWS)
    lanes = max(min(n_shards, LEAST_LANES), n_shards // LANE_SHARDS)
    shards = _blocks(vectors, n_shards, terms, packed).select((F.col("block") % lanes).alias("lane"), F.lit(False).alias("asks"), "ids", "weights")
    every_lane = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))
    visits = _blocks(queries, n_blocks, terms, packed).select(every_lane.alias("lane"), F.lit(True).alias("asks"), "ids", "weights")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, held = None, []
        for batch in batches:
            for place in range(len(batch)):
                here, asks, ids, weights = (batch.column(c)[place].as_py() for c in ("lane", "asks", "ids", "weights"))
                ids, weights = np.frombuffer(ids, np.int64), np.frombuffer(weights, packed).reshape(terms, -1).astype(kind)
                if here != lane:
                    lane, held = here, []
                if not asks:
                    held.append((ids, weights, weights.min(1), weights.max(1)))
                elif held:
                    yield from best_of_block(ids, np.ascontiguousarray(weights.T), held, k)

    rows = shards.unionByName(visits).repartition("lane").sortWithinPartitions("lane", "asks")
    found = rows.mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

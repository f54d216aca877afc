"""Near-duplicate vectors through binary codes of random rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.components import connected_components
from panelspark.session import materialise

MISS = 1e-4
CONFIDENCE = 5.0
MOST_BITS = 24


def rotations(size: int, n: int, seed: int = 5) -> np.ndarray:
    """``n`` random rotations of ``size`` dimensions, side by side."""
    rng = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(n)], axis=1)


def tables_for(cosine: float, bits: int) -> int:
    """Hash tables of ``bits`` bits that together miss a pair at ``cosine`` with a chance of ``MISS`` at most."""
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISS) / math.log(1 - agree))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors``: ``id``, ``n_links`` (other vectors at ``cosine`` or above) and ``component`` (smallest id reachable by links).

    Only vectors of the same ``group`` link.  A null group, and a vector that is null, zero or has null or
    non-finite components, links with nothing.  Equal vectors are compared with others once.

    A vector's code is the signs of its random rotations.  Pairs whose codes agree in all bits of one of several tables are
    candidates; the number of bits follows the number of vectors, and the number of tables makes a miss at the threshold rarer than
    1 in 10,000.  With the stored correction factor (how well the signs stand for the vector) a code gives an
    unbiased estimate of a candidate pair's cosine.  Where its confidence bound can reach the threshold, the cosine is computed exactly, in double precision.
    Vectors of another length than their partner's never link.
    """
    small_batches(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(group).alias("g"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    valid = materialise(rows.where(F.col("id").isNotNull() & F.col("g").isNotNull() & F.coalesce(usable, F.lit(False))).distinct())
    classes = materialise(valid.groupBy("g", "v").agg(F.min("id").alias("rep"), F.count("*").alias("n")))
    members = materialise(valid.join(classes, ["g", "v"]).select("rep", "n", "id"))
    found = classes.groupBy(F.size("v").alias("size")).count().collect()
    links = None
    for size, count in ((r["size"], r["count"]) for r in found):
        bits = min(max(8, math.ceil(math.log2(count))), MOST_BITS)
        part = _pairs(classes.where(F.size("v") == size), size, bits, cosine)
        links = part if links is None else links.unionByName(part)
    if links is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    links = materialise(links)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b")))
    others = both.groupBy(F.col("a").alias("rep")).agg(F.sum("n_b").alias("others"))
    counted = members.join(others, "rep", "left").groupBy("id").agg(F.sum(F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    components = connected_components(links.select("a", "b").unionByName(members.select(F.col("id").alias("a"), F.col("rep").alias("b"))))
    return rows.select("id").join(counted, "id", "left").join(components, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def _pairs(classes: DataFrame, size: int, bits: int, cosine: float) -> DataFrame:
    """Linked pairs of classes (``a``, ``b``) with the classes' sizes (``n_a``, ``n_b``)."""
    tables = tables_for(cosine, bits)
    turns = rotations(size, math.ceil(tables * bits / size))
    n_turns = turns.shape[1] // size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            v = _matrix(batch.column(1))
            largest = np.abs(v).max(1, keepdims=True)
            v = v / largest
            turned = (v / np.linalg.norm(v, axis=1, keepdims=True)) @ turns
            signs = turned > 0
            keys = signs[:, :tables * bits].reshape(-1, tables, bits) @ weights
            factors = np.abs(turned).reshape(-1, n_turns, size).sum(2) / math.sqrt(size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(list(keys), pa.list_(pa.int64())),
                pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()),
                pa.array([x.tobytes() for x in factors.astype(np.float32)], pa.binary()),
                pa.array([x.tobytes() for x in turned[:, :size].astype(np.float32)], pa.binary()),
            ], ["rep", "g", "keys", "code", "factors", "turned"])

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            # The first rotation's exact values of one side give all others by turning back and forth.
            a = np.frombuffer(b"".join(batch.column("turned").to_pylist()), np.float32).reshape(len(batch), size) @ (turns[:, :size].T @ turns).astype(np.float32)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
            signs = np.unpackbits(code, axis=1)[:, :n_turns * size].astype(np.float32) * 2 - 1
            factors = np.frombuffer(b"".join(batch.column("factors").to_pylist()), np.float32).reshape(len(batch), n_turns)
            guess = ((a * signs).reshape(len(batch), n_turns, size).sum(2) / math.sqrt(size) / factors).mean(1)
            error = np.sqrt(((1 - factors ** 2).clip(0) / factors ** 2 / max(size - 1, 1)).sum(1)) / n_turns
            yield batch.select(["a", "b"]).filter(pa.array(guess + CONFIDENCE * error + 1e-3 >= cosine))

    codes = materialise(classes.select("rep", "v", F.xxhash64("g").alias("g")).mapInArrow(encode, "rep long, g long, keys array<long>, code binary, factors binary, turned binary"))
    keyed = codes.select("rep", "g", F.posexplode("keys").alias("table", "k")).select("rep", F.xxhash64("g", "table", "k").alias("key"))
    pairs = keyed.select(F.col("rep").alias("a"), "key").join(keyed.select(F.col("rep").alias("b"), "key"), "key").where("a > b").select("a", "b").distinct()
    close = pairs.join(codes.select(F.col("rep").alias("a"), "turned"), "a").join(codes.select(F.col("rep").alias("b"), "code", "factors"), "b") \
        .select("a", "b", "turned", "code", "factors").mapInArrow(estimate, "a long, b long")
    one = classes.select(F.col("rep").alias("a"), F.col("v").alias("v_a"), F.col("g").alias("g_a"), F.col("n").alias("n_a"))
    two = classes.select(F.col("rep").alias("b"), F.col("v").alias("v_b"), F.col("g").alias("g_b"), F.col("n").alias("n_b"))

    def dot(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    exact = dot("v_a", "v_b") / (F.sqrt(dot("v_a", "v_a")) * F.sqrt(dot("v_b", "v_b")))
    return close.join(one, "a").join(two, "b").where("g_a = g_b").where(exact >= cosine).select("a", "b", "n_a", "n_b")

"""Near duplicates of whole texts: an exact Jaccard join on word shingles through parity sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.components import connected_components
from panelspark.llm.hashing import byte_rows, mix, shingles, word_hashes
from panelspark.session import materialise

BAND = 1.25
KEYS = 24
SMALL_BANDS = 12  # sets of up to 14 shingles
SMALL_CELLS = 64
STARS = 2
PAIRED_GROUP = 16
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1 << 26


def sketch_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a shingle set: the first cells of its parity sketches, one sketch for each of two size bands.

    A sketch XORs every shingle's hash into one of its cells, so each shingle that two sets don't
    share changes one cell at most: the number of differing cells is a lower bound of the symmetric
    difference.  Similar sets differ in D shingles at most, where D follows from the band's largest
    size, so of 1.5 * (D + 1) cells a third are equal at least (pigeonhole), and half on average.  The first 24 cells that hold
    two shingles or more are keys.  A single shingle is too common a match, except in the smallest
    sets, which get more cells than shingles.  In simulations with pairs at the threshold no pair of any size lacked a common key.
    """
    keys = []
    own = int(math.log(len(found)) / math.log(BAND) + 1e-9)
    for band in (own, own + 1):
        largest = int(BAND ** (band + 1)) + 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        small = band <= SMALL_BANDS
        cells = SMALL_CELLS if small else max(8, 3 * (differ + 1) // 2)
        cell = ((found >> np.uint64(40)) * np.uint64(cells)) >> np.uint64(24)
        near = cell < 3 * KEYS
        cell, held = cell[near], found[near]
        order = np.argsort(cell, kind="stable")
        cell, held = cell[order], held[order]
        first = np.flatnonzero(np.diff(cell, prepend=np.uint64(1 << 40)))
        if not len(first):
            continue
        full = np.diff(np.append(first, len(cell))) >= (1 if small else 2)
        sums, first = np.bitwise_xor.reduceat(held, first)[full][:KEYS], first[full][:KEYS]
        keys.append(mix(sums + cell[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def shingle_sets(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row: ``id``, ``n`` distinct shingles, ``whole`` (a hash of the set) and the ``keys`` to join on."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, keys = [], [], []
            for row in byte_rows(batch.column(1)):
                found = shingles(word_hashes(row)[0], words)
                sizes.append(len(found))
                wholes.append(int(mix(np.array([found.sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]))
                keys.append(sketch_keys(found, percent).view(np.int64) if len(found) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "whole", "keys"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(describe, "id long, n long, whole long, keys array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole shingle sets are similar enough, counted exactly."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, second = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for b, one, other in zip(batch.column(1).to_pylist(), byte_rows(batch.column(2)), byte_rows(batch.column(3))):
                if b != last:
                    last, second = b, shingles(word_hashes(other)[0], words)
                first = shingles(word_hashes(one)[0], words)
                common = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _stars(members: DataFrame) -> DataFrame:
    """Each member with two others of its key's group, the same for all."""
    chosen = [F.min(F.struct(F.xxhash64("id", F.lit(star)).alias("order"), "id", "n", "component")).alias(f"o{star}") for star in range(STARS)]
    other = members.groupBy("key").agg(*chosen).select("key", F.explode(F.array(*[f"o{star}" for star in range(STARS)])).alias("o"))
    return members.join(other.select("key", F.col("o.id").alias("b"), F.col("o.n").alias("n_b"), F.col("o.component").alias("component_b")), "key")


def _still_open(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members with their new components, in groups that hold several; of groups with the same members, one is enough."""
    members = members.select("key", "id", "n").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("id")).alias("one"), F.sum(F.xxhash64("id", F.lit(1)).cast("decimal(20,0)")).alias("two"))
    groups = groups.where("low != high").groupBy("members", "one", "two").agg(F.min("key").alias("key"))
    return members.join(groups.select("key", "members"), "key")


def _every_pair(members: DataFrame) -> DataFrame:
    other = members.select("key", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("component_b"))
    return members.join(other, "key").where("id < b")


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """Two to four bits for each shingle of a set, of which every shingle flips one.

    So sketches of one width differ in no more bits than their sets differ in shingles.
    """
    width = max(64, 2 << (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [parity_sketch(shingles(word_hashes(row)[0], words)).tobytes() for row in byte_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.binary())], ["id", "sketch"])

    return texts.select("id", "text").mapInArrow(describe, "id long, sketch binary")


def close_pairs(rows: pa.Table, percent: int, nearest: bool) -> pa.Table:
    """Pairs of different components whose sketches leave room for ``percent``; with ``nearest``, one at most for each row.

    ``rows`` holds one or two blocks of a group; of two blocks, only pairs across them are compared.
    """
    ids, sizes, component, block = (rows.column(c).to_numpy() for c in ("id", "n", "component", "block"))
    sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
    widths = np.array([len(s) for s in sketches])
    across = block.min() != block.max()
    one, other = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for width in np.unique(widths).tolist():
        own, wide = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        at = np.concatenate([own, wide])
        bits = np.stack([sketches[i] for i in own] + [sketches[i][:width] ^ sketches[i][width:] for i in wide])
        for i in range(len(own)):
            me, rest = at[i], at[i + 1:]
            near = (component[rest] != component[me]) & (100 * np.minimum(sizes[rest], sizes[me]) >= percent * np.maximum(sizes[rest], sizes[me]))
            if across:
                near &= block[rest] != block[me]
            near = np.flatnonzero(near)
            apart = np.bitwise_count(bits[i + 1 + near] ^ bits[i]).sum(1, dtype=np.int64)
            fits = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[rest[near]] + sizes[me]))
            if nearest and len(fits):
                fits = fits[[apart[fits].argmin()]]
            one.append(np.full(len(fits), ids[me]))
            other.append(ids[rest[near[fits]]])
    return pa.table({"id": np.concatenate(one), "b": np.concatenate(other)})


def _close(members: DataFrame, sketches: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of large groups by their sketches.  Each group is dealt into blocks, and each two blocks are compared on their own."""
    groups = members.groupBy("key").agg(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    rows = members.join(groups.withColumn("blocks", F.ceil("blocks")), "key").join(sketches, "id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "id", "n", "component", "block", "sketch")
    return rows.groupBy("key", "low", "high").applyInArrow(lambda block: close_pairs(block, percent, nearest), "id long, b long")


def linked_components(vertices: DataFrame, texts: Callable[[DataFrame], DataFrame], links: DataFrame | None, words: int, percent: int) -> DataFrame:
    """Components (``id``, ``component``) of vertices that are linked by similar texts, or already by ``links``.

    ``vertices`` holds ``id``, its set's size ``n`` and ``keys``; ``texts`` gives ``id`` and ``text`` for a table of ids.
    Vertices that share a key are candidates.  At first each candidate meets two vertices of its key's group, and links are
    followed to components.  Groups that still hold several components are compared pair by pair: those of up to 16 at once,
    larger ones by parity sketches, which rule out most pairs that are not similar.  There each vertex first meets the nearest
    one of another component, and then all that are left.
    """
    def fitting(met: DataFrame) -> DataFrame:
        return met.where("component != component_b").where(100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")).select("id", "b")

    keyed = vertices.select(F.explode("keys").alias("key"), "id", "n")
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    members = materialise(keyed.join(shared, "key").withColumn("component", F.col("id")))
    known = materialise(texts(members.select("id").distinct()))
    components, tried, sketches = None, None, None
    for step in ("stars", "nearest", "rest"):
        if step == "stars":
            pairs = fitting(_stars(members))
        else:
            large = members.where(F.col("members") > PAIRED_GROUP)
            if sketches is None:
                sketches = materialise(_sketches(known.join(large.select("id").distinct(), "id", "left_semi"), words))
            pairs = _close(large, sketches, percent, step == "nearest")
            if step == "nearest":
                pairs = pairs.unionByName(fitting(_every_pair(members.where(F.col("members") <= PAIRED_GROUP))))
        pairs = pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = materialise(pairs)
        if tried is not None and pairs.isEmpty():
            continue
        tried = pairs if tried is None else tried.unionByName(pairs)
        similar = materialise(_similar(pairs, known, words, percent))
        # What is known so far goes on as one link from each vertex to its component.
        links = similar if links is None else links.unionByName(similar)
        components = materialise(connected_components(links))
        links = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        if step != "rest":
            members = materialise(_still_open(members, components))
    return components


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component``, the smallest id reachable by links.

    Two texts link when at least ``percent`` of their distinct ``words``-word shingles are common to both.  A text with
    fewer words is one shingle; null, empty and blank texts have none and link with nothing.  Rows with equal sets are
    compared with others once.  Rows without an id have a null component.  Rows that repeat an id are one document.
    """
    small_batches(docs.sparkSession)
    sets = materialise(shingle_sets(docs, key, text, words, percent))
    linkable = sets.where("id is not null and n > 0")
    vertices = materialise(linkable.groupBy("n", "whole").agg(F.min("id").alias("id"), F.any_value("keys").alias("keys")))
    copies = linkable.join(vertices.select("n", "whole", F.col("id").alias("b")), ["n", "whole"]).where("id != b").select(F.col("id").alias("a"), "b")

    def texts(ids: DataFrame) -> DataFrame:
        return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(ids, "id").dropDuplicates(["id"])

    components = linked_components(vertices, texts, materialise(copies), words, percent)
    return sets.select("id", F.col("n").alias("n_shingles")).join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))

"""Repeated passages: paragraphs that stand, exactly or nearly, in several documents.

Paragraphs are long lines and blocks of short ones.  Stretches that the words themselves mark out
are compared as well, so that a passage pasted into other text is found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.components import connected_components
from panelspark.llm.hashing import byte_rows, mix, ordered_shingles, word_hashes
from panelspark.llm.near_text import linked_components
from panelspark.session import materialise

LEAST_WORDS = 40
PASTED_WORDS = 50
MOST_KEYS = 40
PART_SHINGLES = 1 << 15


def bands_for(similarity: float, recall: float = 0.999, unlike: float = 0.2, accident: float = 0.05) -> tuple[int, int]:
    """Fewest MinHash bands, and the hashes in each, that find pairs at ``similarity`` with chance ``recall`` and pairs at ``unlike`` rarely."""
    for rows in range(1, 20):
        bands = next((b for b in range(1, MOST_KEYS + 1) if 1 - (1 - similarity ** rows) ** b >= recall), None)
        if bands and 1 - (1 - unlike ** rows) ** bands <= accident:
            return bands, rows
    raise ValueError(f"no {MOST_KEYS} bands reach a recall of {recall} at a similarity of {similarity}")


def _over_rows(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = least_or_most(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least_or_most(values[:-rest], values[rest:]) if rest else values


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some ``width`` values in a row."""
    edge = np.zeros(width - 1, values.dtype)
    least = np.concatenate([edge, _over_rows(np.minimum, values, width), edge])
    return np.flatnonzero(_over_rows(np.maximum, least, width) == values)


def marked_stretches(runs: np.ndarray, words: int, length: int, pasted: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of stretches of ``length`` words, chosen by content alone, and a hash of each one's shingles.

    ``runs`` are a text's shingles in order.  A stretch begins at the least of every ``pasted - length + 1`` of them in a row.
    So two texts that share ``pasted`` words in a row always have an equal stretch, wherever those words stand.
    """
    if len(runs) < pasted - words + 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    held = length - words + 1
    first = least_places(runs, pasted - length + 1)
    first = first[first + held <= len(runs)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(runs, dtype=np.uint64)])
    return first, mix(sums[first + held] - sums[first]).view(np.int64)


def paragraph_places(text: np.ndarray, starts: np.ndarray, least_words: int) -> np.ndarray:
    """Paragraphs of ``least_words`` words or more as rows: first and end byte, first and end word.

    A line with that many words is a paragraph; so are the shorter lines that follow each other up to a blank or a long line.
    """
    lines = np.concatenate([[0], np.flatnonzero(text == 10) + 1, [len(text)]])
    at = np.searchsorted(starts, lines)
    held = np.diff(at)
    alone = (held == 0) | (held >= least_words)
    first = np.flatnonzero(alone | np.append(True, alone[:-1]))
    last = np.append(first[1:], len(held))
    places = np.stack([lines[first], lines[last], at[first], at[last]], 1)
    return places[places[:, 3] - places[:, 2] >= least_words]


def band_keys(sets: list[np.ndarray], twist: np.ndarray) -> np.ndarray:
    """MinHash band keys of shingle sets, one row a set; ``twist`` holds an odd factor for each band and hash."""
    keys = np.empty((len(sets), len(twist)), np.int64)
    ends = np.cumsum([len(s) for s in sets])
    done = 0
    while done < len(sets):
        before = ends[done - 1] if done else 0
        to = max(done + 1, int(np.searchsorted(ends, before + PART_SHINGLES, "right")))
        held = np.concatenate(sets[done:to])
        first = np.concatenate([[0], ends[done:to - 1] - before])
        for band, factors in enumerate(twist):
            key = np.full(to - done, band, np.uint64)
            for factor in factors:
                key = mix(key + np.minimum.reduceat(held * factor, first))
            keys[done:to, band] = key.view(np.int64)
        done = to
    return keys


def paragraph_sets(docs: DataFrame, key: str, text: str, words: int, percent: int, least_words: int, pasted_words: int) -> DataFrame:
    """Each paragraph of ``least_words`` words or more: document, hash of its text as ``version``, place in bytes, set size, set hash as ``id`` and band keys.

    The marked stretches of each text follow as rows without version and keys; ``again`` is true where an equal one stands earlier in the text.
    """
    twist = np.random.default_rng(11).integers(1, 1 << 63, bands_for(percent / 100), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "n", "id", "version", "keys", "again"]
        for batch in batches:
            sets: list[np.ndarray] = []
            places = [np.empty((0, 4), np.int64)]
            marked: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(5)]
            for doc, version, raw in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), byte_rows(batch.column(1))):
                hashes, starts = word_hashes(raw)
                if len(hashes) < least_words:
                    continue
                runs = ordered_shingles(hashes, words)
                first, whole = marked_stretches(runs, words, least_words, pasted_words)
                bounds = np.append(starts, len(raw))
                again = np.ones(len(first), np.int64)
                again[np.unique(whole, return_index=True)[1]] = 0
                for column, value in zip(marked, (np.full(len(first), doc), bounds[first], bounds[first + least_words] - bounds[first], whole, again)):
                    column.append(value)
                found = paragraph_places(raw, starts, least_words)
                places.append(np.column_stack([np.full(len(found), doc), found[:, 0], found[:, 1] - found[:, 0], np.full(len(found), version)]))
                sets += [np.unique(runs[one:other - words + 1]) for one, other in found[:, 2:].tolist()]
            at = np.concatenate(places)
            size = np.array([len(s) for s in sets], np.int64)
            whole = mix(np.array([s.sum() for s in sets], np.uint64) + size.astype(np.uint64)).view(np.int64)
            keys = band_keys(sets, twist)
            keys = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (at[:, 0], at[:, 1], at[:, 2], size, whole, at[:, 3])), keys, pa.nulls(len(sets), pa.bool_())], names)
            doc, start, length, whole, again = (pa.array(np.concatenate(c), pa.int64()) for c in marked)
            size = pa.array(np.full(len(doc), least_words - words + 1), pa.int64())
            yield pa.RecordBatch.from_arrays([doc, start, length, size, whole, pa.nulls(len(doc), pa.int64()), pa.nulls(len(doc), keys.type), again.cast(pa.bool_())], names)

    return docs.select(F.col(key).cast("long"), text, F.xxhash64(text)).mapInArrow(
        describe, "doc_id long, start long, length long, n long, id long, version long, keys array<long>, again boolean")


def _repeated(places: DataFrame) -> DataFrame:
    """Places whose cluster stands in several documents, and whether each is its cluster's first.

    The clusters are written first: a join of two plain tables can be split where one passage holds most places.
    """
    clusters = places.groupBy("cluster").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    clusters = materialise(clusters.where("first.doc_id != last"))
    return places.join(clusters, "cluster").select(
        "doc_id", "start", "end", "cluster", (F.struct("doc_id", "start") == F.col("first")).alias("kept"))


def _repeated_stretches(stretches: DataFrame) -> DataFrame:
    """The same for stretches, most of which stand in one document only: these are dropped first, by whole numbers alone."""
    clusters = stretches.groupBy(F.col("id").alias("cluster")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    clusters = materialise(clusters.where("first != last").select("cluster", "first"))
    return stretches.withColumnRenamed("id", "cluster").join(clusters, "cluster").select(
        "doc_id", "start", "end", "cluster", ((F.col("doc_id") == F.col("first")) & ~F.col("again")).alias("kept"))


def _joined(paragraphs: DataFrame, stretches: DataFrame) -> DataFrame:
    """The repeated paragraphs, and the repeated stretches outside them with those that overlap joined to one passage.

    Finds that overlap in some document, directly or through others, get one cluster: each run of them links its clusters to
    its smallest one, so that copies of a long text give the same few links.  The windows hold the finds of one document.
    """
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    before, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = paragraphs.withColumn("line", F.lit(True)).unionByName(stretches.withColumn("line", F.lit(False)))
    found = found.withColumn("apart", F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)).cast("int"))
    found = found.withColumn("in_line", F.coalesce(F.max(F.when(F.col("line"), F.col("end"))).over(so_far) >= F.col("end"), F.lit(False)))
    found = found.withColumn("run", F.sum("apart").over(so_far)).drop("apart")
    found = materialise(found.withColumn("least", F.min("cluster").over(Window.partitionBy("doc_id", "run"))).drop("run"))
    links = found.where("cluster != least").select(F.col("cluster").alias("a"), F.col("least").alias("b"))
    linked = connected_components(links).select(F.col("id").alias("cluster"), "component")

    run = Window.partitionBy("doc_id", "line", "kept").orderBy("start", "end")
    begins = F.col("line") | F.coalesce(F.col("start") >= F.max("end").over(run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    passage = F.sum(F.col("begins").cast("int")).over(run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passages = found.where("line or not in_line").withColumn("begins", begins).withColumn("passage", passage).groupBy("doc_id", "line", "kept", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("least").alias("cluster"))
    return passages.join(linked, "cluster", "left").select("doc_id", "start", "end", F.coalesce("component", "cluster").alias("cluster"), "kept")


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                        least_words: int = LEAST_WORDS, pasted_words: int = PASTED_WORDS) -> DataFrame:
    """Every passage that repeats across documents.

    Columns: ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text), ``cluster``, and ``kept``, which is true for the
    first place, by document and start, of each paragraph or stretch: the others are what a clean-up removes.  Passages that overlap in
    a document have one cluster, which can so keep words that only some of its documents share.

    Paragraphs are lines of ``least_words`` words or more, and blocks of shorter lines with as many words together, up to a blank or a
    long line.  So one that is wrapped equals the same one on a single line.  Two link when at least ``percent`` of their distinct
    ``words``-word shingles are common to both, counted exactly for those that collide in a MinHash band; clusters are
    the components of these links and of overlaps.  ``pasted_words`` words in a row that are common to two documents are always found, also inside
    other text and over several lines, by stretches of ``least_words`` words with equal shingles.  Null and empty texts, and rows without an id, have no passages.
    """
    small_batches(docs.sparkSession)
    docs = docs.where(F.col(key).isNotNull())
    found = materialise(paragraph_sets(docs, key, text, words, percent, least_words, pasted_words))
    lines = found.where("keys is not null")
    vertices = lines.groupBy("id").agg(F.any_value("n").alias("n"), F.any_value("keys").alias("keys"))

    def texts(ids: DataFrame) -> DataFrame:
        """The text of one place of each id, cut from its document."""
        first = lines.join(ids, "id").groupBy("id").agg(F.min(F.struct("doc_id", "version", "start", "length")).alias("at"))
        whole = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))
        cut = F.expr("substring(text, cast(start + 1 as int), cast(length as int))").cast("string")
        return whole.join(materialise(first.select("id", "at.*")), ["doc_id", "version"]).select("id", cut.alias("text")).dropDuplicates(["id"])

    components = linked_components(vertices, texts, None, words, percent)
    end = (F.col("start") + F.col("length")).alias("end")
    placed = lines.select("doc_id", "start", end, "id").join(components, "id", "left").withColumn("cluster", F.coalesce("component", "id"))
    stretches = found.where("keys is null").select("doc_id", "start", end, "id", "again")
    return _joined(_repeated(placed), _repeated_stretches(stretches))

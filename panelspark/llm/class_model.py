"""Scoring texts with a class-based bigram model: words share statistics through classes that exchange clustering finds.

The most frequent words exchange classes in turn; all others are first grouped by their endings.  Then every one of these words chooses a class
of its own, from the classes that stand before and after it in all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.hashing import byte_rows, word_ends, word_hashes
from panelspark.session import materialise

ENDINGS = 255
UNITS = 1024  # the end of a text, the word endings, and the most frequent words: what exchange clustering starts from
CLASSES = 32
TABLE_WORDS = 1 << 18
ADDED = 0.1
PRIOR = 10.0
TASK_WORDS = 1 << 20


def words_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending (1 to 255, from the last two bytes) of every word."""
    hashes, starts = word_hashes(text)
    if not len(hashes):
        return hashes.view(np.int64), starts
    last = word_ends(text, starts) - 1
    code = text[last].astype(np.int64) * 31 + text[np.maximum(last - 1, starts)]
    return hashes.view(np.int64), 1 + code % ENDINGS


@dataclass(frozen=True)
class Units:
    """The model's units: 0 ends a text, a frequent word is a unit of its own, any other word counts with those of its ending."""

    words: np.ndarray  # hashes of the frequent words, sorted

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return endings
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1 + ENDINGS, endings)


def _gain(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, n_classes: int, rounds: int = 12) -> np.ndarray:
    """Classes of the units of a bigram count matrix.

    Each unit in turn, most frequent first, moves to the class that makes the corpus likeliest, until none moves.  Unit 0 keeps class 0 to itself.
    """
    n = len(pairs)
    sizes = pairs.sum(0) + pairs.sum(1)
    order = [u for u in np.argsort(-sizes, kind="stable").tolist() if u and sizes[u]]
    classes = np.zeros(n, np.int64)
    classes[1:] = 1
    for i, u in enumerate(order):
        classes[u] = 1 + i % (n_classes - 1)
    member = np.eye(n_classes)[classes]
    counts = member.T @ pairs @ member

    for _ in range(rounds):
        moved = 0
        for u in order:
            own, self_pairs = classes[u], pairs[u, u]
            after, before = pairs[u] @ member, pairs[:, u] @ member
            after[own] -= self_pairs
            before[own] -= self_pairs
            counts[own] -= after
            counts[:, own] -= before
            counts[own, own] -= self_pairs
            rows, columns, diagonal = counts.sum(1), counts.sum(0), np.diag(counts)
            score = (_gain(counts + after) - _gain(counts)).sum(1) + (_gain(counts + before[:, None]) - _gain(counts)).sum(0)
            score += _gain(diagonal + after + before + self_pairs) - _gain(diagonal + after) - _gain(diagonal + before) + _gain(diagonal)
            score -= _gain(rows + after.sum() + self_pairs) - _gain(rows) + _gain(columns + before.sum() + self_pairs) - _gain(columns)
            score[0] = -np.inf
            best = int(score.argmax())
            if score[best] <= score[own] + 1e-6:
                best = int(own)
            counts[best] += after
            counts[:, best] += before
            counts[best, best] += self_pairs
            if best != own:
                member[u] = np.eye(n_classes)[best]
                classes[u] = best
                moved += 1
        if not moved:
            break
    return classes


def best_classes(between: np.ndarray, own: np.ndarray, starts: np.ndarray, sides: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The class that makes the corpus likeliest for each word of a batch, all weighed against the same counts ``between`` of class pairs.

    A word's neighbours are a run of ``sides`` that begins at its place in ``starts``: the class of a word before it, or that of one after it
    plus the number of classes, ``n`` times each.  ``own`` is the class in which ``between`` counts the word.
    """
    classes = len(between)
    lengths = np.diff(np.append(starts, len(sides)))
    # Row s holds the counts of all classes next to side s; the last two rows are the classes' sizes as second and as first of a pair.
    counts = np.vstack([between, between.T, between.sum(0), between.sum(1)])

    def change(rows: np.ndarray, held: np.ndarray, added: np.ndarray) -> np.ndarray:
        base = counts[rows]
        base[np.arange(len(rows)), held] -= added
        base = np.maximum(base, 0)
        return _gain(base + added[:, None]) - _gain(base)

    score = np.add.reduceat(change(sides, np.repeat(own, lengths), n), starts)
    for row, side in ((2 * classes, sides < classes), (2 * classes + 1, sides >= classes)):
        score -= change(np.full(len(own), row), own, np.add.reduceat(n * side, starts))
    score[:, 0] = -np.inf
    best = score.argmax(1)
    at = np.arange(len(own))
    return np.where(score[at, best] > score[at, own] + 1e-6, best, own)


@dataclass(frozen=True)
class Vocabulary:
    """The learned words: all of them in the table ``words`` (``word``, ``n``, ``class``), the most frequent also at hand in every task."""

    words: DataFrame
    frequent: Broadcast  # hashes, sorted, with their counts and classes
    units: Units
    unit_classes: np.ndarray  # also the classes of words never seen, by their endings


@dataclass(frozen=True)
class ClassModel:
    """Everything scoring needs."""

    vocabulary: Vocabulary
    moves: np.ndarray  # log10 chance of a class after another
    rooms: np.ndarray  # log10 of each class's smoothed size
    tokens: int
    distinct: int
    texts: int


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    """How often every word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def table() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for raw in byte_rows(batch.column(0)):
                held.append(word_hashes(raw)[0].view(np.int64))
                size += len(held[-1])
                if size >= TASK_WORDS:
                    yield table()
                    held, size = [], 0
        yield table()

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pair_units(docs: DataFrame, text: str, units: Units) -> np.ndarray:
    """How often each unit follows each other one."""
    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            row = [np.zeros(1, np.int64)]
            for raw in byte_rows(batch.column(0)):
                row += [units.of(*words_of(raw)), np.zeros(1, np.int64)]
            line = np.concatenate(row)
            pairs, n = np.unique(line[:-1] * UNITS + line[1:], return_counts=True)
            seen[pairs] += n
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], ["pair", "n"])

    return _matrix(docs.select(text).mapInArrow(pair_up, "pair long, n long"), UNITS)


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(size * size)
    matrix[found["pair"].to_numpy(np.int64)] = found["n"]
    return matrix.reshape(size, size)


def _choose_classes(docs: DataFrame, text: str, units: Units, classes: np.ndarray, between: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word that is no unit of its own."""
    n_classes = len(between)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def table() -> pa.RecordBatch:
            words, own, before, after = (np.concatenate(part) for part in zip((np.empty(0, np.int64),) * 4, *held))
            found, first, at = np.unique(words, return_index=True, return_inverse=True)
            keys, n = np.unique(np.concatenate([at * 2 * n_classes + before, at * 2 * n_classes + n_classes + after]), return_counts=True)
            at = keys // (2 * n_classes)
            return pa.RecordBatch.from_arrays([pa.array(found[at]), pa.array(own[first][at].astype(np.int32)), pa.array((keys % (2 * n_classes)).astype(np.int32)),
                                               pa.array(n.astype(np.int64))], ["word", "own", "side", "n"])

        for batch in batches:
            for raw in byte_rows(batch.column(0)):
                hashes, endings = words_of(raw)
                found = units.of(hashes, endings)
                line = classes[np.concatenate([[0], found, [0]])]
                other = np.flatnonzero(found <= ENDINGS)
                held.append((hashes[other], line[other + 1], line[other], line[other + 2]))
                size += len(other)
                if size >= TASK_WORDS:
                    yield table()
                    held, size = [], 0
        yield table()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column(2)
            entries = lists.flatten()
            side, n = (entries.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            starts = np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))[:-1]).astype(np.int64)
            best = best_classes(between, batch.column(1).to_numpy().astype(np.int64), starts, side, n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.add.reduceat(n * (side < n_classes), starts)), pa.array(best.astype(np.int32))], ["word", "n", "class"])

    # Dealt out by word once; both groupings keep to that.
    seen = docs.select(text).mapInArrow(neighbours, "word long, own int, side int, n long").repartition("word")
    seen = seen.groupBy("word", "side").agg(F.min("own").alias("own"), F.sum("n").alias("n"))
    return seen.groupBy("word").agg(F.min("own").alias("own"), F.collect_list(F.struct("side", "n")).alias("sides")).mapInArrow(choose, "word long, n long, class int")


def fit(docs: DataFrame, text: str = "text", n_classes: int = CLASSES, table_words: int = TABLE_WORDS) -> ClassModel:
    """Count all words of ``docs`` and give each a class.

    Null and empty texts count as an end alone.  What reaches the driver has a fixed size: the pair counts of 1,024 units and the ``table_words`` most frequent words.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.count()
    counts = materialise(_count_words(docs, text))
    top = counts.orderBy(F.desc("n"), "word").limit(UNITS - 1 - ENDINGS).toPandas().sort_values("word")
    units = Units(top["word"].to_numpy(np.int64))
    pairs = _pair_units(docs, text, units)
    classes = exchange(pairs, n_classes)
    member = np.eye(n_classes)[classes]

    own = spark.createDataFrame([(int(w), int(n), int(c)) for w, n, c in zip(top["word"], top["n"], classes[1 + ENDINGS:])], "word long, n long, class int")
    words = materialise(_choose_classes(docs, text, units, classes, member.T @ pairs @ member).unionByName(own))
    sizes = words.agg(F.count("*"), F.sum("n"), *[F.count_if(F.col("n") >= (1 << i)) for i in range(48)]).first()
    least = next(1 << i for i in range(48) if sizes[2 + i] <= table_words)
    table = words.where(F.col("n") >= least).toPandas().sort_values("word")
    frequent = spark.sparkContext.broadcast(tuple(table[c].to_numpy(np.int64) for c in ("word", "n", "class")))
    vocabulary = Vocabulary(words, frequent, units, classes)

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_classes * n_classes, np.int64)
        for batch in batches:
            for line in byte_rows(batch.column(0)):
                line = line.astype(np.int64)
                seen += np.bincount(line[:-1] * n_classes + line[1:], minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["pair", "n"])

    between = _matrix(class_lines(docs.select(F.lit(None).cast("long").alias("id"), text), vocabulary).select("line").mapInArrow(pair_up, "pair long, n long"), n_classes)
    size = between.sum(0)
    share = (size + 1) / (size + 1).sum()
    moves = np.log10((between + PRIOR * share) / (between.sum(1, keepdims=True) + PRIOR))
    distinct = np.zeros(n_classes)
    for found in words.groupBy("class").count().collect():
        distinct[found["class"]] = found["count"]
    distinct[0] = 1
    return ClassModel(vocabulary, moves, np.log10(size + ADDED * (distinct + 1)), (sizes[1] or 0) + texts, sizes[0] + (texts > 0), texts)


def class_lines(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each row of ``docs`` (an id and a text) the classes of its words between two ends, one byte each, as ``line``.

    ``n_known`` counts the learned words and ``found`` adds up the logarithms of all words' smoothed counts.
    Frequent words are at hand in every task; all others come by a join.
    """
    frequent, units, unit_classes = vocabulary.frequent, vocabulary.units, vocabulary.unit_classes

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_counts, classes = frequent.value
        logs = np.log10(word_counts + ADDED)
        for batch in batches:
            lines, known, found, rare, places = [], [], [], [], []
            for raw in byte_rows(batch.column(1)):
                hashes, endings = words_of(raw)
                line = unit_classes[np.concatenate([[0], units.of(hashes, endings), [0]])].astype(np.uint8)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                hit = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                line[1:-1][hit] = classes[at[hit]]
                lines.append(line.tobytes())
                known.append(int(hit.sum()))
                found.append(float(logs[at[hit]].sum()))
                rare.append(hashes[~hit])
                places.append(np.flatnonzero(~hit).astype(np.int32) + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lines, pa.binary()), pa.array(known, pa.int64()), pa.array(found, pa.float64()),
                pa.array(rare, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
            ], ["id", "line", "known", "found", "rare", "places"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for line, places in zip(byte_rows(batch.column(1)), batch.column(4)):
                line = line.copy()
                if places.is_valid:
                    place, found = (places.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                    line[place] = found
                lines.append(line.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.binary()), batch.column(2), batch.column(3)], ["id", "line", "n_known", "found"])

    rows = docs.mapInArrow(look_up, "id long, line binary, known long, found double, rare array<long>, places array<int>")
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "places")).alias("r")).select("row", "r.places", F.col("r.rare").alias("word"))
    rare = rare.join(vocabulary.words, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_found"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("places", "class"))).alias("classes"))
    joined = rows.drop("rare", "places").join(rare, "row", "left")
    return joined.select("id", "line", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                         (F.col("found") + F.coalesce("rare_found", F.lit(0.0))).alias("found"), "classes").mapInArrow(fill, "id long, line binary, n_known long, found double")


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_tokens`` (words and the end), ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 chances of the whole text: ``base_score`` takes each token alone, with 0.1 added to all counts; ``score`` is
    the class model's, a class after the class before it and then the word within its class, smoothed alike.  A null text is empty: an end alone.
    """
    small_batches(docs.sparkSession)
    moves, rooms, texts = model.moves, model.rooms, model.texts
    room = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    end = float(np.log10(texts + ADDED))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = list(byte_rows(batch.column(1)))
            sizes = np.array([len(line) - 1 for line in lines], np.int64)
            context = np.array([moves[line[:-1], line[1:]].sum() - rooms[line[1:]].sum() for line in lines], np.float64)
            found = batch.column(3).to_numpy() + end
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), pa.array(batch.column(2).to_numpy() + (texts > 0)), pa.array(found - sizes * room), pa.array(found + context),
            ], ["id", "n_tokens", "n_known", "base_score", "score"])

    lines = class_lines(docs.select(F.col(key).cast("long").alias("id"), text), model.vocabulary)
    return lines.mapInArrow(measure, "id long, n_tokens long, n_known long, base_score double, score double")

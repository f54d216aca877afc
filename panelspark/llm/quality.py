"""Text quality by compression: how much better a dictionary of good texts compresses a text than one of bad texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.columns import small_batches
from panelspark.llm.hashing import byte_rows
from panelspark.session import materialise

PIECE_BYTES = 400
DICTIONARY_BYTES = 112 << 10
SAMPLE_DOCS = 3000
SAMPLE_PIECES = 9000
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the line that turns the size difference into log-odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # A dictionary that was too small to train is plain content.
    trained = dictionary[:4] == b"\x37\xa4\x30\xec"
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES] or b" " * 8


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """Bytes that the good dictionary saves over the bad one, per byte of text.

    The whole text is compressed, piece by piece, so that the dictionaries and not the text's own repetitions do the work.
    """
    @F.arrow_udf("double")
    def difference(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with_good, with_bad = _compressor(good), _compressor(bad)
        for column in columns:
            out = []
            for row in byte_rows(column):
                saved = 0
                for at in range(0, len(row), PIECE_BYTES):
                    piece = row[at:at + PIECE_BYTES]
                    saved += len(with_bad.compress(piece)) - len(with_good.compress(piece))
                out.append(saved / max(len(row), 1))
            yield pa.array(out, pa.float64())

    return difference(text)


def _pieces(sample: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, pieces = [], []
            for label, row in zip(batch.column(0).to_pylist(), byte_rows(batch.column(1))):
                parts = [row[at:at + PIECE_BYTES].tobytes() for at in range(0, len(row), PIECE_BYTES)]
                pieces += parts
                labels += [label] * len(parts)
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(pieces, pa.binary())], ["label", "piece"])

    return sample.select("label", "text").mapInArrow(cut, "label int, piece binary")


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one standardised value, by Newton's method with a light penalty."""
    mean, spread = float(x.mean()), float(x.std()) or 1.0
    design = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-6])
        step = np.linalg.solve(curve, design.T @ (y - p) - np.array([0.01, 1e-6]) * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
        sample_docs: int = SAMPLE_DOCS, sample_pieces: int = SAMPLE_PIECES) -> CompressionClassifier:
    """Learn from labelled documents (1 good, 0 bad; other labels are ignored).

    At most ``sample_docs`` documents of each label are read, picked by their id's hash: half give the
    dictionaries' pieces, at most ``sample_pieces`` each, half calibrate the score.  The offset is set for the share of good
    labels among all of them.  Without documents of both labels every text gets that share as its score.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("key", F.lit(3))
    picked = known.where("label = 0").orderBy(order, "key").limit(sample_docs).unionByName(known.where("label = 1").orderBy(order, "key").limit(sample_docs))
    # At most 2 * sample_docs rows of two numbers.
    sample = materialise(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(picked), "key"))
    learn = F.pmod(F.xxhash64("key", F.lit(5)), F.lit(2)) == 0
    pieces = materialise(_pieces(sample.where(learn)))
    dictionaries = [
        _dictionary([bytes(r["piece"]) for r in pieces.where(F.col("label") == i).orderBy(F.xxhash64("piece"), "piece").limit(sample_pieces).collect()])
        for i in (0, 1)
    ]
    share = math.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    bad, good = dictionaries
    rows = sample.where(~learn).select("label", size_difference(F.col("text"), good, bad).alias("x")).toPandas()
    y = rows["label"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return CompressionClassifier(good, bad, 0.0, share)
    slope, offset = _fit_line(rows["x"].to_numpy(float), y)
    return CompressionClassifier(good, bad, slope, offset + share - math.log(y.sum() / (len(y) - y.sum())))


def score(docs: DataFrame, model: CompressionClassifier, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that a text is good.  Null and empty texts have no difference in size and get the offset's score."""
    small_batches(docs.sparkSession)
    odds = model.slope * size_difference(F.col(text), model.good, model.bad) + model.offset
    return docs.withColumn(column, 1 / (1 + F.exp(-odds)))

"""Stages of the corpus pipeline: each takes the documents its predecessor kept and lets one operator's decisions take effect.

Every column of the documents survives each stage, whatever its name; only the last replaces one named ``ids``.  Repeated rows are rows of their own, but one of
them at most passes the near duplicates.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, quality, secret_scan
from panelspark.llm.columns import free_name, n_words, packed
from panelspark.llm.mixing import mix_sources
from panelspark.llm.near_text import near_groups
from panelspark.llm.queries import tokenizer_file, training_labels
from panelspark.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier bad than good; null and empty texts are scored like others."""
    model = quality.fit(docs, training_labels(spark, folder))
    score = free_name(docs, "score")
    return quality.score(docs, model, column=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a number of their own, so rows that repeat an id or have none are compared as well; one
    without an id stays only if its whole group has none.  Texts without words are in no group and stay.
    """
    row = free_name(docs, "row")
    numbered = materialise(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_groups(numbered, key=row).select(F.col("id").alias(row), "component")
    ids = numbered.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("place"))
    first = groups.join(ids, row).groupBy("component").agg(F.min("place").alias("place"))
    return numbered.join(first.select(F.col("place")[row].alias(row)), row, "left_semi").drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark, and bring ``n_chars`` up to date where the documents have it."""
    spans = free_name(docs, "secrets")
    found = secret_scan.find_secrets(docs, secret_scan.fit(docs), column=spans)
    masked = found.withColumn("text", secret_scan.mask(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.drop(spans)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; one row per copy.  Texts without words get none."""
    rows = docs.select("doc_id", "source", n_words(F.col("text")).alias("words"), packed(docs).alias("doc"))
    mixed = mix_sources(rows, F.col("words")).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text; a null text has none."""
    return bpe.encode(docs, tokenizer_file())

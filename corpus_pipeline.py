"""Corpus preparation: from raw documents to token ids, one operator a stage.

Each stage takes the session, the documents that its predecessor kept and the folder of
the input tables, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import stages
from panelspark.session import materialise
from panelspark.tables import read_table

STAGES = [
    ("quality classifier", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("secret scan", stages.mask_secrets),
    ("source mix", stages.mix),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table: one row per document copy that the mix takes, with its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs

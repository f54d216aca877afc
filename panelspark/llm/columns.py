"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of characters other than space and the five ASCII line and tab characters.
WORD_PATTERN = r"[^ \t-\r]+"
ARROW_ROWS = 1000


def packed(df: DataFrame, made: Iterable[str] = ()) -> Column:
    """All columns of ``df`` in one struct, so that no name can clash with those an operator works with.

    Columns named like one that the operator adds (``made``) are left out: the operator's own values replace them.
    """
    own = {name.lower() for name in made}
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in df.columns if c.lower() not in own]
    return F.struct(*kept) if kept else F.struct(F.lit(None).cast("string").alias("_none"))


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def small_batches(spark: SparkSession) -> None:
    """Let Python workers get at most 1,000 rows at once, so that a batch of long texts fits in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= ARROW_ROWS:
        spark.conf.set(key, str(ARROW_ROWS))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it where ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

"""Loading the input tables by name from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_TABLES = ("clubs", "raters", "library_exports", "meetings", "overlay_ratings", "export_text")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; parquet keeps column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(folder, name))


def ensure_not_empty(df: DataFrame, what: str) -> DataFrame:
    """Fail when a source holds no rows (a one-row probe, not a full count)."""
    if df.isEmpty():
        raise ValueError(f"{what} holds no rows")
    return df

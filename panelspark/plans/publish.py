"""Publishing all dashboard tables together.

Every run writes its tables into a new folder and enters them in the manifest last, so readers see the tables of one run: the old
ones until the manifest is written, then the new ones.  Folders of earlier runs stay until the owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES_AT_ONCE = 6


def publish(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], out: str) -> DataFrame:
    """Write all tables and publish them; gives each one's name, number of rows and number of different clubs.

    Several tables are computed at a time, as one alone rarely keeps all cores busy.  What they share should be built before.
    """
    run = uuid.uuid4().hex
    paths = {name: f"{out.rstrip('/')}/{run}/{name}" for name in tables}
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(lambda name: tables[name]().write.parquet(paths[name]), tables))
    counted = None
    for name, path in paths.items():
        counts = spark.read.parquet(path).agg(F.count("*").alias("n_rows"), F.count_distinct("club_id").alias("n_clubs"))
        entry = counts.select(F.lit(name).alias("dataset"), "n_rows", "n_clubs", F.lit(path).alias("path"))
        counted = entry if counted is None else counted.unionByName(entry)
    # One file, so that it appears whole or not at all.
    counted.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_manifest(out))
    return published(spark, out).select("dataset", "n_rows", "n_clubs")


def _manifest(out: str) -> str:
    return f"{out.rstrip('/')}/manifest"


def published(spark: SparkSession, out: str) -> DataFrame:
    """The manifest of the latest complete run."""
    manifest = spark.read.parquet(_manifest(out))
    return manifest.where(F.col("published_at") == F.lit(manifest.agg(F.max("published_at")).first()[0]))


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table of the latest complete run."""
    return spark.read.parquet(published(spark, out).where(F.col("dataset") == name).first()["path"])

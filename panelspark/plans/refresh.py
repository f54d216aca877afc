"""Incremental refresh after some export files were replaced, added or removed.

Given the previous combined rows and processed rows, and the current input
tables, the refresh

1. fingerprints every export file on both sides (distinct row count and an
   order-free sum of row hashes of the combined rows, one small row per file)
   and keeps the files whose fingerprint differs or exists on one side only;
2. takes the combined rows of the raters owning a changed file from the
   current tables and keeps every other rater's previous rows unchanged;
3. recomputes the processed rows of the clubs owning a changed file (pivot,
   match and sheet merge restricted to those clubs) and keeps every other
   club's previous processed rows.

The result equals a full run over the current tables.  The stored tables
are partitioned by a hash bucket of the rater (combined) and of the club
(processed); ``write_refresh`` rewrites only the buckets holding a changed
rater or an affected club (dynamic partition overwrite), so a rerun after a
stop gives the same tables.  ``n_buckets`` sets the grain: more buckets
mean smaller rewrites and more files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.pivot import pivot_ratings
from panelspark.plans.batch import PROCESSED_COLUMNS, RatingTables, processed_rows
from panelspark.session import materialise
from panelspark.sources.exports import COMBINED_COLUMNS, ingest_library_exports
from panelspark.sources.meetings import ingest_meeting_log
from panelspark.sources.overlay import ingest_overlay


def file_fingerprints(combined: DataFrame) -> DataFrame:
    """Per source_file: rows and the sum of 64-bit row hashes (as an exact decimal)."""
    h = F.xxhash64(*[F.col(c) for c in COMBINED_COLUMNS]).cast("decimal(38,0)")
    return combined.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"), F.sum(h).alias("_h"))


def changed_files(previous: DataFrame, current: DataFrame) -> DataFrame:
    old = file_fingerprints(previous).withColumnsRenamed({"_n": "_n_old", "_h": "_h_old"})
    new = file_fingerprints(current)
    both = old.join(new, "source_file", "full_outer")
    same = F.coalesce((F.col("_n_old") == F.col("_n")) & (F.col("_h_old") == F.col("_h")), F.lit(False))
    return both.filter(~same).select("source_file")


@dataclass
class RefreshResult:
    combined: DataFrame  # the full combined table after the refresh
    processed: DataFrame  # the full processed table after the refresh
    changed_raters: DataFrame  # rater_id, club_id of raters owning a changed file
    affected_clubs: DataFrame  # club_id
    new_combined_rows: DataFrame  # current combined rows of the changed raters
    new_processed_rows: DataFrame  # recomputed processed rows of the affected clubs


def refresh_changed_exports(tables: RatingTables, previous_combined: DataFrame,
                            previous_processed: DataFrame) -> RefreshResult:
    # The current rows feed the fingerprints and the new rows: computed once.
    current = materialise(ingest_library_exports(tables.library_exports, tables.raters, check_empty=False))
    previous_combined = previous_combined.select(*COMBINED_COLUMNS)
    changed = changed_files(previous_combined, current)
    owners = materialise(
        previous_combined.select("source_file", "rater_id", "club_id")
        .unionByName(current.select("source_file", "rater_id", "club_id"))
        .join(changed, "source_file", "left_semi")
        .select("rater_id", "club_id")
        .distinct()
    )
    new_rows = current.join(owners.select("rater_id"), "rater_id", "left_semi")
    combined = previous_combined.join(owners.select("rater_id"), "rater_id", "left_anti").unionByName(new_rows)
    clubs = owners.select("club_id").distinct()
    club_rows = combined.join(clubs, "club_id", "left_semi")
    log = ingest_meeting_log(tables.meetings.join(clubs, "club_id", "left_semi"), check_empty=False)
    sheet = ingest_overlay(tables.overlay_ratings.join(clubs, "club_id", "left_semi"))
    recomputed = processed_rows(log, pivot_ratings(club_rows), sheet, tables.raters)
    kept = previous_processed.select(*PROCESSED_COLUMNS).join(clubs, "club_id", "left_anti")
    return RefreshResult(
        combined=combined,
        processed=kept.unionByName(recomputed),
        changed_raters=owners,
        affected_clubs=clubs,
        new_combined_rows=new_rows,
        new_processed_rows=recomputed,
    )


DEFAULT_BUCKETS = 64


def _bucket(col: str, n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_buckets)).cast("int")


def _write_buckets(df: DataFrame, key: str, order: list[str], path: str, n_buckets: int, dynamic: bool) -> None:
    writer = (
        df.withColumn("bucket", _bucket(key, n_buckets))
        .repartitionByRange("bucket", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("bucket")
    )
    writer.parquet(path)


def write_refresh(spark: SparkSession, result: RefreshResult, combined_path: str, processed_path: str,
                  n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Rewrite the buckets of the two stored tables that hold a changed rater or an affected club.

    A rewritten bucket gets all its rows after the refresh (unchanged raters'
    previous rows included); a bucket left without rows gets an empty
    partition, so its old rows stop being read.  The new rows depend on the
    stored tables being replaced, so they are first materialised in the
    checkpoint folder.  The combined table is written last: changes are found by
    comparing with it, so a refresh that stopped on the way is done again in full.
    """
    touched_r = result.changed_raters.select(_bucket("rater_id", n_buckets).alias("_b")).distinct()
    combined = materialise(
        result.combined.join(touched_r, _bucket("rater_id", n_buckets) == F.col("_b"), "left_semi")
    )
    touched_c = result.affected_clubs.select(_bucket("club_id", n_buckets).alias("_b")).distinct()
    processed = materialise(
        result.processed.join(touched_c, _bucket("club_id", n_buckets) == F.col("_b"), "left_semi")
    )
    emptied = materialise(touched_r.join(combined.select(_bucket("rater_id", n_buckets).alias("_b")), "_b", "left_anti"))
    _write_buckets(processed, "club_id", ["club_id", "meeting_no"], processed_path, n_buckets, dynamic=True)
    _write_buckets(combined, "rater_id", ["rater_id", "book_id"], combined_path, n_buckets, dynamic=True)
    empty = spark.createDataFrame([], combined.schema)
    for row in emptied.toLocalIterator():
        empty.write.mode("overwrite").parquet(f"{combined_path.rstrip('/')}/bucket={row['_b']}")


def write_state(spark: SparkSession, combined: DataFrame, processed: DataFrame, combined_path: str,
                processed_path: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Store a full run in the layout the refresh updates: combined by rater bucket, processed by club bucket."""
    _write_buckets(combined, "rater_id", ["rater_id", "book_id"], combined_path, n_buckets, dynamic=False)
    _write_buckets(processed, "club_id", ["club_id", "meeting_no"], processed_path, n_buckets, dynamic=False)


def read_state(spark: SparkSession, combined_path: str, processed_path: str) -> tuple[DataFrame, DataFrame]:
    combined = spark.read.parquet(combined_path).select(*COMBINED_COLUMNS)
    processed = spark.read.parquet(processed_path).select(*PROCESSED_COLUMNS)
    return combined, processed

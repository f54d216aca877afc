"""Streaming ingest of export rows into the combined rating table.

Rows may arrive in any order and twice (late files with an old export time
included).  A stateful ``dropDuplicates`` on (source_file, book_id), with no
watermark so late rows are never dropped, passes each row once; its state
lives in the checkpoint, so a restart neither loses nor repeats rows.  Each
micro-batch is mapped to raters and normalised by the batch ingest code and
written to its own batch folder; the table is the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelspark.sources.exports import ingest_library_exports
from panelspark.streaming.common import batch_path, read_stream

NEEDED = [
    "source_file", "book_id", "title", "author", "my_rating", "average_rating",
    "original_publication_year", "number_of_pages", "exclusive_shelf",
]


def start_export_ingest(spark: SparkSession, source: str, pattern: str | None, raters: DataFrame, out_dir: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    schema = spark.read.parquet(source if pattern is None else f"{source.rstrip('/')}/{pattern}").schema
    rows = read_stream(spark, source, schema, pattern, max_files_per_trigger)
    once = rows.select(*NEEDED).dropDuplicates(["source_file", "book_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice; without it the de-duplication would run twice
        try:
            combined = ingest_library_exports(batch, raters, check_empty=False)
            combined.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))
        finally:
            batch.unpersist()

    writer = once.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_combined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The combined table written by the stream (all committed batches)."""
    from panelspark.sources.exports import COMBINED_COLUMNS

    return spark.read.parquet(out_dir).select(*COMBINED_COLUMNS)

"""Live per-club yearly meeting counts from the meeting log stream.

Rows are de-duplicated on (club_id, meeting_no) in streaming state (no
watermark: rows logged years late still count, repeats never count twice),
dated with the log's M/d/yyyy rule, and counted per (club, year).  The
aggregate is small (clubs x years), so every micro-batch writes the complete
result to its batch folder; the latest committed batch is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.functions.text import parse_mdy_date
from panelspark.streaming.common import batch_path, read_stream


def start_meeting_activity(spark: SparkSession, source: str, pattern: str | None, out_dir: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    schema = spark.read.parquet(source if pattern is None else f"{source.rstrip('/')}/{pattern}").schema
    rows = read_stream(spark, source, schema, pattern, max_files_per_trigger)
    counts = (
        rows.select("club_id", "meeting_no", "meeting_date")
        .dropDuplicates(["club_id", "meeting_no"])
        .select("club_id", F.year(parse_mdy_date("meeting_date")).alias("year"))
        .filter(F.col("year").isNotNull())
        .groupBy("club_id", "year")
        .agg(F.count(F.lit(1)).alias("n_meetings"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts of the latest committed batch."""
    table = spark.read.parquet(out_dir)
    latest = table.agg(F.max("batch").alias("batch"))
    return table.join(latest, "batch").select("club_id", F.col("year").cast("int").alias("year"), "n_meetings")

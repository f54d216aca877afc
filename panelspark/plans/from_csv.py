"""The batch job started from files: a folder of export CSV files, a meeting log CSV and a rating sheet CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.batch import RatingTables, write_outputs
from panelspark.plans.jobs import SharedBatch
from panelspark.session import materialise
from panelspark.sources.csv_tables import MEETING_TABLE, SHEET_TABLE, typed_csv
from panelspark.sources.exports import read_export_csv_dir


def process_from_csv(spark: SparkSession, exports: str, log: str, sheet: str, raters: DataFrame, out: str) -> DataFrame:
    """The processed club table of these files; it is also written to ``out`` as CSV, with the unmatched meetings and the combined rows.

    An export row belongs to the rater whose registered file ends its file's path.  Fails when the export folder holds no CSV file or the log no row.
    """
    # Several steps read the export rows; the files are parsed once.
    tables = RatingTables(raters, materialise(read_export_csv_dir(spark, exports)), typed_csv(spark, log, MEETING_TABLE), typed_csv(spark, sheet, SHEET_TABLE))
    result = SharedBatch(tables)
    write_outputs(result, out, "csv")
    return result.processed

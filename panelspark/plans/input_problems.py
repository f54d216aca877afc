"""What the batch job silently drops or doubles, listed for the clubs to mend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import match_key
from panelspark.sources.exports import path_suffixes


def missing_exports(raters: DataFrame, exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Raters whose registered file ends no path of the clean or the messy export files."""
    files = exports.select("source_file").unionByName(lines.select("source_file")).distinct()
    present = files.select(F.explode(path_suffixes(F.col("source_file"))).alias("export_file"))
    return raters.where("export_file is not null").join(present, "export_file", "left_anti")


def input_problems(raters: DataFrame, exports: DataFrame, lines: DataFrame, unmapped: DataFrame, meeting_log: DataFrame, unmatched: DataFrame, processed: DataFrame, sheet: DataFrame) -> DataFrame:
    """One row per club, kind of problem and subject, with the number of rows concerned.

    Files of no registered rater have no club.  A record can have several problems.
    """
    names = raters.select("club_id", F.col("display_name").alias("rater_name"))
    titles = meeting_log.select("club_id", match_key("title").alias("_title"))
    doubled = processed.groupBy("club_id", "meeting_no").agg(F.count("*").alias("n_rows")).where("n_rows > 1")

    def problem(rows: DataFrame, name: str, subject: Column, n_rows: Column | None = None, club: Column | None = None) -> DataFrame:
        rows = rows.select((F.col("club_id") if club is None else club).alias("club_id"), F.lit(name).alias("problem"), subject.cast("string").alias("subject"), (F.lit(1) if n_rows is None else n_rows).alias("n"))
        return rows.groupBy("club_id", "problem", "subject").agg(F.sum("n").cast("long").alias("n_rows"))

    number = F.col("meeting_no")
    return reduce(DataFrame.unionByName, [
        problem(unmapped, "file unregistered", F.col("source_file"), F.col("n_rows"), F.lit(None).cast("long")),
        problem(missing_exports(raters, exports, lines), "export missing", F.col("export_file")),
        problem(unmatched, "meeting unmatched", number),
        problem(meeting_log.where("meeting_date is null"), "meeting undated", number),
        problem(doubled, "meeting doubled", number, F.col("n_rows")),
        problem(sheet.join(names, ["club_id", "rater_name"], "left_anti"), "sheet name unknown", F.col("rater_name")),
        problem(sheet.withColumn("_title", match_key("title")).join(titles, ["club_id", "_title"], "left_anti"), "sheet title unused", F.col("_title")),
    ])

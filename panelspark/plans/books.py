"""Questions about books over the exports of all clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.text import match_key
from panelspark.operators.pivot import EXACT_DECIMAL
from panelspark.operators.quantiles import box_stats


def decade_rating_box_stats(combined: DataFrame) -> DataFrame:
    """Box-plot summary of the books of each publication decade, every book counting once with its mean rating and earliest year."""
    books = combined.groupBy("book_id").agg(F.avg("rating").alias("value"), F.min("publication_year").alias("year"))
    decade = (F.floor(F.col("year") / 10) * 10).cast("long")
    return box_stats(books.where("value is not null and year is not null").withColumn("decade", decade), "decade", "value", "book_id")


def next_reads(combined: DataFrame, meeting_log: DataFrame, shortlist: int = 10) -> DataFrame:
    """The books that most raters of a club want to read and that it never had on its log, planned meetings included."""
    discussed = meeting_log.select("club_id", match_key("title").alias("_key")).where("_key is not null").distinct()
    known = combined.withColumn("_key", match_key("title")).join(discussed.withColumn("_seen", F.lit(1)), ["club_id", "_key"], "left")
    wants = F.when(F.col("shelf") == "to-read", F.col("rater_id"))
    per_rater = known.groupBy("club_id", "book_id", "rater_id").agg(
        F.max(wants).alias("wants"), F.max("_seen").alias("_seen"), F.sum(F.col("external_rating").try_cast(EXACT_DECIMAL)).alias("external_rating"),
        F.count("external_rating").alias("n_external"), F.min(F.struct("title", "author")).alias("book"))
    rating = F.round(F.try_divide(F.sum("external_rating"), F.sum("n_external")).cast("double"), 6)
    books = per_rater.groupBy("club_id", "book_id").agg(
        F.count("wants").alias("n_wanting"), F.max("_seen").alias("_seen"), rating.alias("external_rating"), F.min("book").alias("book")).where("n_wanting > 0 and _seen is null")
    order = Window.partitionBy("club_id").orderBy(F.desc("n_wanting"), F.desc_nulls_last("external_rating"), F.asc("book_id"))
    return books.withColumn("position", F.row_number().over(order)).where(F.col("position") <= shortlist).select(
        "club_id", "position", "book_id", "book.title", "book.author", "n_wanting", "external_rating")

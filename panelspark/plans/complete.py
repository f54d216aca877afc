"""The club table with every meeting exactly once, by book instead of by title, author and year.

Spellings and years of one book no longer split its ratings, and a meeting with a mistyped title gets the book it meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import match_key
from panelspark.operators.overlay_merge import empty_ratings
from panelspark.operators.pivot import EXACT_DECIMAL, sorted_map
from panelspark.plans.batch import combine_sheet
from panelspark.session import materialise

COMPLETE_COLUMNS = ["club_id", "meeting_no", "meeting_date", "title", "author", "proposed_by", "book_id", "matched_by", "external_rating", "ratings", "panel_mean"]


def chosen_books(meeting_log: DataFrame, combined: DataFrame, repairs: DataFrame) -> DataFrame:
    """The book of each meeting: of those with its title the one that most of the club's raters exported, else the nearest of ``repairs``."""
    spread = combined.groupBy("club_id", "book_id").agg(F.count_distinct("rater_id").alias("n"))
    titles = combined.select("club_id", "book_id", match_key("title").alias("_key")).distinct().join(spread, ["club_id", "book_id"])
    by_title = titles.groupBy("club_id", "_key").agg(F.min(F.struct(-F.col("n"), "book_id"))["book_id"].alias("titled"))
    by_repair = repairs.groupBy("club_id", "meeting_no").agg(F.min(F.struct("edits", ~F.col("in_own_club"), "book_id"))["book_id"].alias("repaired"))
    rows = meeting_log.withColumn("_key", match_key("title")).join(by_title, ["club_id", "_key"], "left").join(by_repair, ["club_id", "meeting_no"], "left")
    how = F.when(F.col("titled").isNotNull(), "title").when(F.col("repaired").isNotNull(), "repair")
    return rows.withColumn("book_id", F.coalesce("titled", "repaired")).withColumn("matched_by", how).drop("_key", "titled", "repaired")


def complete_club_table(meeting_log: DataFrame, combined: DataFrame, repairs: DataFrame, sheet: DataFrame, raters: DataFrame) -> DataFrame:
    """One row per meeting with its book's ratings in the club; gaps are filled from the sheet and the panel mean is that of the registered raters."""
    rows = materialise(chosen_books(meeting_log, combined, repairs))
    used = combined.join(rows.select("book_id").distinct(), "book_id", "left_semi")
    external = used.groupBy("book_id").agg(F.try_divide(F.sum(F.col("external_rating").try_cast(EXACT_DECIMAL)), F.count("external_rating")).cast("double").alias("external_rating"))
    means = used.where("rating is not null").groupBy("club_id", "book_id", "rater_name").agg(F.avg("rating").alias("mean"))
    ratings = means.groupBy("club_id", "book_id").agg(sorted_map(F.collect_list(F.struct(F.col("rater_name").alias("key"), F.col("mean").alias("value")))).alias("ratings"))
    rows = rows.join(external, "book_id", "left").join(ratings, ["club_id", "book_id"], "left").withColumn("ratings", F.coalesce("ratings", empty_ratings()))
    return combine_sheet(rows, sheet, raters).select(*COMPLETE_COLUMNS)

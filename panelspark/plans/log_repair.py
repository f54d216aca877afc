"""Finding the books that clubs meant by meeting titles which match none of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.near_titles import near_titles, plain_author, plain_title
from panelspark.operators.pivot import EXACT_DECIMAL
from panelspark.session import materialise


def identify_unmatched(unmatched: DataFrame, combined: DataFrame, edits: int = 2) -> DataFrame:
    """The books that each unmatched meeting row can have meant, from the exports of all clubs.

    A book is a candidate if some rater's row for it has the meeting's author and a title at most ``edits`` edits away; case, extra spaces and a series
    name in brackets don't count.  ``in_own_club`` tells whether a rater of the club exported it.
    """
    names = [plain_author("author").alias("author"), plain_title("title").alias("title")]
    asked = unmatched.select("club_id", "meeting_no", F.col("title").alias("meeting_title"), F.col("author").alias("meeting_author"), *names)
    books = materialise(combined.select("book_id", *names).distinct())
    near = near_titles(asked, books, edits)
    found = (
        asked.join(near, (asked["author"] == near["author"]) & (asked["title"] == near["left_title"]))
        .select("club_id", "meeting_no", "meeting_title", "meeting_author", near["author"].alias("author"), F.col("right_title").alias("title"), "edits")
        .join(books, ["author", "title"])
        .groupBy("club_id", "meeting_no", "book_id").agg(F.first("meeting_title").alias("title"), F.first("meeting_author").alias("author"), F.min("edits").alias("edits"))
    )
    found = materialise(found)
    rated = combined.join(found.select("book_id").distinct(), "book_id", "left_semi")
    rating = rated.groupBy("book_id").agg(F.try_divide(F.sum(F.col("external_rating").try_cast(EXACT_DECIMAL)), F.count("external_rating")).cast("double").alias("external_rating"))
    own = rated.select("club_id", "book_id", F.lit(True).alias("in_own_club")).distinct()
    return found.join(rating, "book_id").join(own, ["club_id", "book_id"], "left").select(
        "club_id", "meeting_no", "title", "author", "book_id", "edits", F.coalesce("in_own_club", F.lit(False)).alias("in_own_club"), "external_rating")

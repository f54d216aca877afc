"""Predicted ratings from learned offsets of raters and books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialise

LOWEST, HIGHEST = 1.0, 5.0


def _offsets(ratings: DataFrame, own: str, other: DataFrame | None, key: str, pull: float) -> DataFrame:
    """How far each rater's (or book's) ratings lie from what the other side explains, drawn towards 0 by ``pull`` further ratings of no difference."""
    rest = F.col("left_over")
    if other is not None:
        ratings = ratings.join(other, key, "left")
        rest = rest - F.coalesce("offset", F.lit(0.0))
    return materialise(ratings.groupBy(own).agg((F.sum(rest) / (F.count(rest) + pull)).alias("offset")))


def learn_offsets(ratings: DataFrame, pull: float = 3.0, rounds: int = 4) -> tuple[float, DataFrame, DataFrame]:
    """The mean of all ratings, and an offset for each rater and each book, fitted in turns so that neither counts what the other explains."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    mean = (LOWEST + HIGHEST) / 2 if mean is None else mean
    ratings = materialise(ratings.select("rater_id", "book_id", (F.col("rating") - mean).alias("left_over")))
    raters = _offsets(ratings, "rater_id", None, "book_id", pull)
    books = _offsets(ratings, "book_id", raters, "rater_id", pull)
    for _ in range(rounds - 1):
        raters = _offsets(ratings, "rater_id", books, "book_id", pull)
        books = _offsets(ratings, "book_id", raters, "rater_id", pull)
    return mean, raters, books


def predict(rows: DataFrame, model: tuple[float, DataFrame, DataFrame]) -> DataFrame:
    """``rows`` with ``predicted``: the mean plus both offsets, from 1 to 5.  Unknown raters and books have no offset."""
    mean, raters, books = model
    rows = rows.join(raters.withColumnRenamed("offset", "_rater"), "rater_id", "left").join(books.withColumnRenamed("offset", "_book"), "book_id", "left")
    value = F.lit(mean) + F.coalesce("_rater", F.lit(0.0)) + F.coalesce("_book", F.lit(0.0))
    return rows.withColumn("predicted", F.least(F.greatest(value, F.lit(LOWEST)), F.lit(HIGHEST))).drop("_rater", "_book")


def predict_unrated(combined: DataFrame) -> DataFrame:
    """Predictions for all books that a rater has but didn't rate, and for a tenth of the ratings, which are kept from learning to test the model."""
    rated = F.coalesce(F.col("rating").between(LOWEST, HIGHEST), F.lit(False))
    is_test = rated & (F.pmod(F.col("rater_id") + F.col("book_id"), F.lit(10)) == 0)
    rows = materialise(combined.select("rater_id", "book_id", "rating", is_test.alias("is_test"), rated.alias("rated")))
    model = learn_offsets(rows.where("rated and not is_test"))
    return predict(rows.where("is_test or rating is null"), model).select("rater_id", "book_id", "is_test", "rating", "predicted")

"""Joining titles that differ by a few edits, without comparing every pair.

A title of some length is cut into one segment more than there may be edits, so one segment of it stands unchanged in every
title within that distance, at most that many places away.  Equal segments are found by an equi-join
(within one author), and only the pairs that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import collapse_space


def plain_title(title: Column | str) -> Column:
    """Lower-cased title with single spaces, without a series name in brackets at its end."""
    text = F.lower(collapse_space(title))
    cut = F.regexp_extract(text, r"(?s)^(.*\S)\s*\([^(]*\)$", 1)
    return F.when(cut != "", cut).otherwise(text)


def plain_author(author: Column | str) -> Column:
    return F.lower(collapse_space(author))


def _segments(length: Column, edits: int) -> list[tuple[int, Column, Column]]:
    """Number, first place (from 1) and size of each segment of a title of this length."""
    parts = edits + 1
    start = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return [(i, start[i] + 1, start[i + 1] - start[i]) for i in range(parts)]


def _segment(author: Column, length: Column, number: int, text: Column) -> Column:
    return F.struct(author.alias("author"), length.cast("int").alias("length"), F.lit(number).alias("number"), text.alias("text"))


def near_titles(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of different (author, title) texts of both sides with equal authors and titles at most ``edits`` insertions, deletions or replacements apart.

    Both sides have columns ``author`` and ``title``; the result has ``author``, ``left_title``, ``right_title`` and ``edits``.  Nulls match nothing.
    """
    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.select("author", F.col("title").alias(name)).where(f"author is not null and {name} is not null").distinct()

    held = texts(right, "right_title").withColumn("n", F.char_length("right_title"))
    own = [_segment(F.col("author"), F.col("n"), i, F.substring("right_title", at, size)) for i, at, size in _segments(F.col("n"), edits)]
    held = held.select("right_title", F.explode(F.array(*own)).alias("segment"))

    # Where the segments of a title of each possible length can stand in this one.
    asked = texts(left, "left_title").withColumn("n", F.explode(F.sequence(F.greatest(F.char_length("left_title") - edits, F.lit(0)), F.char_length("left_title") + edits)))
    looked = [
        _segment(F.col("author"), F.col("n"), i, F.substring("left_title", at + shift, size))
        for i, at, size in _segments(F.col("n"), edits) for shift in range(-edits, edits + 1)
    ]
    places = [at + shift for _, at, _ in _segments(F.col("n"), edits) for shift in range(-edits, edits + 1)]
    asked = asked.select("left_title", F.explode(F.array_distinct(F.array(*[F.when(place >= 1, s) for s, place in zip(looked, places)]))).alias("segment")).where("segment is not null")
    pairs = asked.join(held, "segment").select("segment.author", "left_title", "right_title").distinct()
    return pairs.withColumn("edits", F.levenshtein("left_title", "right_title", edits)).where("edits >= 0")

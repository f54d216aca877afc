"""Case-insensitive title match of meeting rows to rated items within each club.

The join key is (club_id, Unicode lower case of the title); both sides
carry the key as a column so the join is an equi-join that Spark can hash,
sort-merge or broadcast.  Item columns are renamed with a ``_right`` suffix
where they collide with the meeting side.  A null title never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.text import match_key

JOIN_KINDS = {
    "inner": "inner",
    "left": "left",
    "right": "right",
    "full": "full",
    "outer": "full",
    "semi": "left_semi",
    "anti": "left_anti",
    "cross": "cross",
}

MATCH_COLUMNS = ["club_id", "meeting_no", "title", "author", "title_right", "author_right", "publication_year", "panel_mean"]


def _items_side(items: DataFrame) -> DataFrame:
    renamed = items.withColumnsRenamed({"title": "title_right", "author": "author_right", "club_id": "_club_r"})
    return renamed.withColumn("_key_r", match_key("title_right"))


def match_titles(meetings: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join meeting rows to items of the same club whose lower-cased titles are equal.

    ``how`` is one of inner, left, right, full (outer), semi, anti, cross.
    ``cross`` pairs every meeting row with every item of the same club.
    Semi and anti return meeting columns only; the others return all meeting
    columns, the item columns, and ``club_id`` from whichever side is present.
    """
    kind = JOIN_KINDS[how]
    left = meetings.withColumn("_key", match_key("title"))
    right = _items_side(items)
    # The two sides share no column name, so plain names resolve without ambiguity
    # even when both sides derive from the same tables.
    same_club = F.col("club_id") == F.col("_club_r")
    cond = same_club if kind == "cross" else same_club & (F.col("_key") == F.col("_key_r"))
    joined = left.join(right, cond, "inner" if kind == "cross" else kind)
    if kind in ("left_semi", "left_anti"):
        return joined.drop("_key")
    other = [c for c in right.columns if c not in ("_club_r", "_key_r")]
    meeting_cols = [c for c in meetings.columns if c != "club_id"]
    return joined.select(
        F.coalesce(F.col("club_id"), F.col("_club_r")).alias("club_id"),
        *meeting_cols,
        *other,
    )


def match_report(meetings: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """The compact match view: meeting number and title/author of both sides, item year and panel mean."""
    return match_titles(meetings, items, how).select(*MATCH_COLUMNS)

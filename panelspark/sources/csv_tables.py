"""Reading the meeting log and the manual sheet from CSV files with their own headers.

Clubs keep their log and sheet as spreadsheets: the log's headers are in
the club's language, and the sheet has one column per rater.  These readers
bring such files to the table forms the jobs use (``meetings`` and long
``overlay_ratings``); all columns are read as text and parsed by the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.sources.csv_files import READ_OPTIONS
from panelspark.tables import ensure_not_empty

MEETING_FIELDS = ["club_id", "meeting_no", "meeting_date", "book_title", "book_author", "page_count", "proposed_by",
                  "location", "extra", "logged_at"]
MEETING_TABLE = ("club_id long, meeting_no long, meeting_date string, book_title string, book_author string, page_count string, "
                 "proposed_by string, location string, extra string, logged_at timestamp")
SHEET_TABLE = "club_id long, title string, author string, rater_name string, rating string"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header, every column as text (a leading byte-order mark is dropped)."""
    return ensure_not_empty(spark.read.options(**READ_OPTIONS).csv(path), f"CSV source {path}")


def typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file or folder whose header holds the columns of ``schema``, in any order, as a table of these columns.

    Values that don't fit their column's type are null.
    """
    fields = T.StructType.fromDDL(schema).fields
    text = rename_columns(read_csv_text(spark, path), {f.name: f.name for f in fields})
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns, renamed (header text -> column name); fails on a missing header."""
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def meetings_from_csv(spark: SparkSession, path: str, club_id: int, mapping: dict[str, str]) -> DataFrame:
    """One club's meeting log CSV as ``meetings`` rows.

    ``mapping`` names the CSV header of each log field used, e.g.
    ``{"Nummer": "meeting_no", "Datum": "meeting_date", "Boek": "book_title", ...}``.
    Fields not mapped are null; ``meeting_no`` is read as a whole number.
    """
    picked = rename_columns(read_csv_text(spark, path), mapping)
    cols = []
    for name in MEETING_FIELDS:
        if name == "club_id":
            cols.append(F.lit(club_id).cast("bigint").alias(name))
        elif name == "meeting_no":
            cols.append(F.col(name).try_cast("bigint").alias(name) if name in picked.columns else F.lit(None).cast("bigint").alias(name))
        elif name == "logged_at":
            cols.append(F.lit(None).cast("timestamp").alias(name))
        else:
            cols.append(F.col(name) if name in picked.columns else F.lit(None).cast("string").alias(name))
    return picked.select(*cols)


def sheet_from_wide(wide: DataFrame, club_id: int, id_columns: tuple[str, str] = ("title", "author")) -> DataFrame:
    """A wide manual sheet (title, author, one column per rater) as long ``overlay_ratings`` rows.

    Every rater cell becomes one row, blank cells included (as null), so the
    sheet keeps its meaning: a blank never overwrites a value.
    """
    title, author = id_columns
    raters = [c for c in wide.columns if c not in id_columns]
    long = wide.select(
        F.col(f"`{title}`").alias("title"),
        F.col(f"`{author}`").alias("author"),
        *[F.col(f"`{r}`").cast("string").alias(r) for r in raters],
    ).unpivot(["title", "author"], raters, "rater_name", "rating")
    return long.select(F.lit(club_id).cast("bigint").alias("club_id"), "title", "author", "rater_name", "rating")

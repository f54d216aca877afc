"""Raters' library exports: ingest with provenance, read-shelf scan, file checks.

The exports arrive as one row per exported line with the file path in
``source_file``.  A file belongs to the registered rater whose ``export_file``
(preceded by '/') ends the path.  The mapping is found on the distinct file
paths only (one row per file after a map-side partial aggregation), by
exploding each path into its '/'-suffixes and equi-joining them with the
registry; the resulting file map has one row per file and is joined back to
the rows, by a broadcast while it is small.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.text import (
    collapse_space,
    is_bad_decimal,
    is_bad_whole,
    parse_decimal,
    positive_or_null,
    whole_of,
)
from panelspark.session import materialise
from panelspark.sources.csv_files import READ_OPTIONS, few_listing_tasks
from panelspark.tables import ensure_not_empty

# The 24 fields of a library export file, in file order: header text and column name.
EXPORT_HEADER = [
    ("Book Id", "book_id"),
    ("Title", "title"),
    ("Author", "author"),
    ("Author l-f", "author_lf"),
    ("Additional Authors", "additional_authors"),
    ("ISBN", "isbn"),
    ("ISBN13", "isbn13"),
    ("My Rating", "my_rating"),
    ("Average Rating", "average_rating"),
    ("Publisher", "publisher"),
    ("Binding", "binding"),
    ("Number of Pages", "number_of_pages"),
    ("Year Published", "year_published"),
    ("Original Publication Year", "original_publication_year"),
    ("Date Read", "date_read"),
    ("Date Added", "date_added"),
    ("Bookshelves", "bookshelves"),
    ("Bookshelves with positions", "bookshelves_with_positions"),
    ("Exclusive Shelf", "exclusive_shelf"),
    ("My Review", "my_review"),
    ("Spoiler", "spoiler"),
    ("Private Notes", "private_notes"),
    ("Read Count", "read_count"),
    ("Owned Copies", "owned_copies"),
]
EXPORT_FIELDS = [name for _, name in EXPORT_HEADER]
EXPORT_HEADER_LINE = ",".join(text for text, _ in EXPORT_HEADER)

EXPORT_FILE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_FIELDS])

COMBINED_COLUMNS = [
    "club_id", "rater_id", "rater_name", "book_id", "title", "author", "rating",
    "external_rating", "publication_year", "pages", "shelf", "source_file",
]


def file_path(folder: str | None = None) -> F.Column:
    """Path of a row's file: in full without the file system's name, or what follows ``folder`` in it.

    Spark percent-encodes the path, so it is decoded, keeping '+' literal, to match the registry's file names.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if folder is None:
        return F.regexp_replace(path, r"^file:", "")
    root = re.sub("^[a-z][a-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    return F.substring(path, F.locate(root, path) + len(root), F.length(path))


def read_export_csv_dir(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.csv`` export files of a folder as export rows with their file path; fails when it holds none."""
    return ensure_not_empty(export_rows(spark, folder, file_path()), f"export folder {folder}")


def export_rows(spark: SparkSession, folder: str | list[str], source_file: F.Column) -> DataFrame:
    """Rows of all ``*.csv`` export files below a folder, or of the files listed."""
    reader = spark.read.schema(EXPORT_FILE_SCHEMA).options(**READ_OPTIONS).option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
    with few_listing_tasks(spark):
        raw = reader.csv(folder)
    return raw.select(
        F.col("book_id").try_cast("bigint").alias("book_id"),
        *[F.col(c) for c in EXPORT_FIELDS[1:]],
        source_file.alias("source_file"),
    )


def path_suffixes(path: F.Column) -> F.Column:
    """Every tail of a path that starts right after a '/'."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, i + 1, n - i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def file_rater_map(exports: DataFrame, raters: DataFrame) -> DataFrame:
    """One row per export file that belongs to a registered rater.

    When several registered files end the same path, the longest (most
    specific) one wins.
    """
    files = exports.select("source_file").distinct()
    registered = raters.filter(F.col("export_file").isNotNull()).select(
        F.col("export_file").alias("_suffix"), "club_id", "rater_id", F.col("display_name").alias("rater_name")
    )
    candidates = files.select("source_file", F.explode(path_suffixes(F.col("source_file"))).alias("_suffix")).join(
        registered, "_suffix"
    )
    best = F.max_by(
        F.struct("club_id", "rater_id", "rater_name"),
        F.struct(F.length("_suffix"), F.col("rater_id")),
    )
    return candidates.groupBy("source_file").agg(best.alias("_r")).select("source_file", "_r.*")


def distinct_export_rows(exports: DataFrame, columns: list[str]) -> DataFrame:
    """Export rows with repeated rows counted once.

    Rows equal in (source_file, book_id) are copies, so a distinct over the
    needed columns drops exactly the repeats; it is a hash aggregation on the
    columns with map-side combining (a key-subset de-duplication would need
    first() buffers and a sort-based aggregation).
    """
    return exports.select(*columns).distinct()


def ingest_library_exports(exports: DataFrame, raters: DataFrame, check_empty: bool = True) -> DataFrame:
    """Combined rating rows of all registered raters' exports (all shelves).

    Text is space-normalised; ratings of zero or less and unparseable ones are
    null; years and pages are whole numbers or null.
    """
    if check_empty:
        ensure_not_empty(exports, "export source")
    needed = [
        "source_file", "book_id", "title", "author", "my_rating", "average_rating",
        "original_publication_year", "number_of_pages", "exclusive_shelf",
    ]
    rows = distinct_export_rows(exports, needed)
    # One row per file.  Written first, so that Spark knows its size and sends it to the export
    # rows instead of shuffling these by file.
    mapping = materialise(file_rater_map(exports, raters))
    # Each raw number is parsed once; the second projection derives from it.
    parsed = rows.join(mapping, "source_file").select(
        "club_id", "rater_id", "rater_name", "book_id",
        collapse_space("title").alias("title"),
        collapse_space("author").alias("author"),
        parse_decimal("my_rating").alias("_rating"),
        parse_decimal("average_rating").alias("external_rating"),
        parse_decimal("original_publication_year").alias("_year"),
        parse_decimal("number_of_pages").alias("_pages"),
        F.col("exclusive_shelf").alias("shelf"),
        "source_file",
    )
    return parsed.select(
        "club_id", "rater_id", "rater_name", "book_id", "title", "author",
        positive_or_null(F.col("_rating")).alias("rating"),
        "external_rating",
        whole_of(F.col("_year")).alias("publication_year"),
        whole_of(F.col("_pages")).alias("pages"),
        "shelf", "source_file",
    )


def with_repaired_exports(combined: DataFrame, repaired: DataFrame, raters: DataFrame) -> DataFrame:
    """Combined rows, completed by the repaired exports of raters who have no row there.

    A rater whose file was delivered in both forms is counted once, by the clean form.
    """
    added = ingest_library_exports(repaired, raters, check_empty=False)
    return combined.unionByName(added.join(combined.select("rater_id").distinct(), "rater_id", "left_anti"))


def ingest_read_shelf(exports: DataFrame, check_empty: bool = True) -> DataFrame:
    """Rows on the 'read' shelf of every file, other numbers left as text."""
    if check_empty:
        ensure_not_empty(exports, "export source")
    cols = [
        "source_file", "book_id", "title", "author", "my_rating", "average_rating",
        "original_publication_year", "number_of_pages", "exclusive_shelf",
    ]
    rows = distinct_export_rows(exports.filter(F.col("exclusive_shelf") == "read"), cols)
    return rows.select(
        "source_file",
        "book_id",
        collapse_space("title").alias("title"),
        collapse_space("author").alias("author"),
        positive_or_null(parse_decimal("my_rating")).alias("rating"),
        "average_rating",
        "original_publication_year",
        "number_of_pages",
    )


def unmapped_export_files(exports: DataFrame, raters: DataFrame) -> DataFrame:
    """Export files that belong to no registered rater, with their distinct row counts."""
    mapping = file_rater_map(exports, raters).select("source_file")
    rows = exports.select("source_file", "book_id").dropDuplicates(["source_file", "book_id"])
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(mapping, "source_file", "left_anti")


def export_validation_report(exports: DataFrame) -> DataFrame:
    """Per export file: rows, and values the lenient number parsing turns into null."""
    cols = ["source_file", "book_id", "my_rating", "original_publication_year", "number_of_pages"]
    rows = distinct_export_rows(exports, cols)
    rating = parse_decimal("my_rating")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(is_bad_decimal("my_rating"))("bad_rating"),
        n(F.col("my_rating").isNull() | (rating <= 0))("unrated"),
        n(is_bad_whole("original_publication_year"))("bad_year"),
        n(is_bad_whole("number_of_pages"))("bad_pages"),
        n(F.col("original_publication_year").isNull())("missing_year"),
    )

"""Readers: CSV export folders with provenance, registry mapping, meeting log, sheet."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelspark.sources.exports import (
    EXPORT_FIELDS,
    EXPORT_HEADER_LINE,
    file_rater_map,
    ingest_library_exports,
    ingest_read_shelf,
    read_export_csv_dir,
    with_repaired_exports,
)
from panelspark.sources.meetings import ingest_meeting_log
from panelspark.sources.overlay import ingest_overlay

RATERS_DDL = "rater_id long, club_id long, display_name string, list_order int, export_file string, active boolean"


def export_line(book_id, title, author, rating, avg, year, pages, shelf):
    fields = [str(book_id), title, author, "", "", "", "", str(rating), str(avg), "", "", str(pages), "",
              str(year), "", "2020/01/01", "", "", shelf, "", "", "", "1", "0"]
    return ",".join(f'"{f}"' if "," in f else f for f in fields)


def write_csv(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join([EXPORT_HEADER_LINE, *lines]) + "\n")


@pytest.fixture
def export_dir(scratch):
    # Made-up export files; the third name holds a space and a '+'.
    write_csv(scratch, "ana_library_export.csv", [export_line(71, "The Salt Road", "Ines Vela", 2, 3.25, 1987, 412, "read")])
    write_csv(scratch, "ben_library_export.csv", [export_line(72, "Glass Orchard", "Joss Tarn", 3, 4.1, 2003, 188, "read")])
    write_csv(scratch, "cy d+e_library_export.csv", [export_line(73, "Winter  Ferry", "Mira Oss", 0, 2.9, 1964, 96, "to-read")])
    return scratch


def registry(spark, folder):
    rows = [
        (1, 10, "Ana", 0, "ana_library_export.csv", True),
        (2, 10, "Ben", 1, "ben_library_export.csv", True),
        (3, 10, "Cy", 2, "cy d+e_library_export.csv", False),
        (4, 10, "Dee", 3, None, True),
    ]
    return spark.createDataFrame(rows, RATERS_DDL)


def test_csv_folder_with_provenance(spark, export_dir):
    rows = read_export_csv_dir(spark, export_dir)
    assert rows.columns == EXPORT_FIELDS + ["source_file"]
    files = {r.source_file.rsplit("/", 1)[1] for r in rows.select("source_file").collect()}
    assert files == {"ana_library_export.csv", "ben_library_export.csv", "cy d+e_library_export.csv"}
    combined = ingest_library_exports(rows, registry(spark, export_dir))
    got = {r.title: r for r in combined.collect()}
    assert set(got) == {"The Salt Road", "Glass Orchard", "Winter Ferry"}
    assert got["Winter Ferry"].rating is None and got["Winter Ferry"].author == "Mira Oss"
    assert got["Winter Ferry"].rater_name == "Cy"  # the file name with a space and '+' maps to its rater
    assert got["The Salt Road"].rating == 2.0 and got["The Salt Road"].pages == 412


def test_repaired_exports_fill_in_for_missing_raters(spark, export_dir):
    raters = registry(spark, export_dir)
    exports = read_export_csv_dir(spark, export_dir)
    combined = ingest_library_exports(exports.filter("source_file not like '%ben%'"), raters)
    # Ana's file was delivered twice, Ben's only as a messy file; the last file belongs to nobody.
    repaired = exports.filter("source_file not like '%cy%'").unionByName(exports.withColumn("source_file", F.lit("/x/nobody.csv")))
    found = with_repaired_exports(combined, repaired, raters)
    assert found.columns == combined.columns
    assert sorted((r.rater_name, r.title) for r in found.collect()) == [("Ana", "The Salt Road"), ("Ben", "Glass Orchard"), ("Cy", "Winter Ferry")]


def test_read_shelf_only(spark, export_dir):
    shelf = ingest_read_shelf(read_export_csv_dir(spark, export_dir))
    assert {r.title for r in shelf.collect()} == {"The Salt Road", "Glass Orchard"}


def test_empty_folder_fails(spark, scratch):
    with pytest.raises(Exception):
        read_export_csv_dir(spark, scratch)


def test_empty_table_fails(spark):
    empty = spark.createDataFrame([], "source_file string, book_id long, title string, author string, my_rating string, "
                                      "average_rating string, original_publication_year string, number_of_pages string, "
                                      "exclusive_shelf string")
    with pytest.raises(ValueError):
        ingest_read_shelf(empty)


def test_longest_registered_file_wins(spark):
    files = spark.createDataFrame([("/data/exports/c1/a/x_library_export.csv",), ("/data/other.csv",)], "source_file string")
    raters = spark.createDataFrame(
        [(1, 1, "Short", 0, "x_library_export.csv", True), (2, 1, "Long", 1, "c1/a/x_library_export.csv", True)],
        RATERS_DDL,
    )
    got = file_rater_map(files, raters).collect()
    assert [(r.source_file, r.rater_name) for r in got] == [("/data/exports/c1/a/x_library_export.csv", "Long")]


def test_meeting_log(spark):
    rows = [
        (1, 1, "11/03/2018", "The Salt Road ", "Ines Vela", None, "Orla", "Old mill", None, dt.datetime(2020, 1, 2)),
        (1, 2, "4/9/2019", "Glass Orchard", "Joss Tarn", None, " Pim", None, None, dt.datetime(2021, 2, 16)),
        (1, 2, "4/9/2019", "Glass Orchard", "Joss Tarn", None, " Pim", None, None, dt.datetime(2021, 2, 16)),
        (1, 3, None, "  ", None, None, "", None, None, dt.datetime(2021, 2, 16)),
    ]
    ddl = ("club_id long, meeting_no long, meeting_date string, book_title string, book_author string, page_count string, "
           "proposed_by string, location string, extra string, logged_at timestamp")
    log = ingest_meeting_log(spark.createDataFrame(rows, ddl))
    assert log.columns == ["club_id", "meeting_no", "meeting_date", "title", "author", "proposed_by", "location"]
    got = {r.meeting_no: r for r in log.collect()}
    assert len(got) == 3
    assert got[1].meeting_date == dt.date(2018, 11, 3) and got[2].meeting_date == dt.date(2019, 4, 9)
    assert got[1].title == "The Salt Road" and got[2].proposed_by == "Pim"
    assert got[3].title is None and got[3].proposed_by is None and got[3].meeting_date is None


def test_sheet(spark):
    rows = [(1, " T ", "A", "Ana", "4"), (1, "T", "A", "Ana", "?"), (1, "T", "A", "Ben", None), (1, "T", "A", "Ben", "3.5")]
    got = ingest_overlay(spark.createDataFrame(rows, "club_id long, title string, author string, rater_name string, rating string"))
    assert [(r.title, r.rating) for r in got.orderBy(F.col("rating").asc_nulls_first()).collect()] == [
        ("T", None), ("T", None), ("T", 3.5), ("T", 4.0)]

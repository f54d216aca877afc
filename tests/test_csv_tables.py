"""Meeting log and manual sheet read from spreadsheet CSV files."""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.sources.csv_tables import meetings_from_csv, read_csv_text, sheet_from_wide
from panelspark.sources.meetings import ingest_meeting_log
from panelspark.sources.overlay import ingest_overlay

LOG_MAPPING = {"Evening": "meeting_no", "Held on": "meeting_date", "Novel": "book_title", "Writer": "book_author",
               "Host": "proposed_by", "Venue": "location"}


def test_log_csv_with_short_last_line(spark, scratch):
    # Made-up log in a club's own headers; the last line lacks its trailing empty field.
    text = (
        "Novel,Writer,Host,Held on,Evening,Venue,Snacks\n"
        "The Salt Road,Ines Vela,Orla,11/03/2018,31,Old mill,figs\n"
        "Glass Orchard ,\"Tarn, Joss\",Pim,4/9/2019,32,Library attic"
    )
    with open(f"{scratch}/log.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    log = ingest_meeting_log(meetings_from_csv(spark, f"{scratch}/log.csv", 1, LOG_MAPPING))
    rows = sorted(log.collect(), key=lambda r: r.meeting_no)
    assert [r.meeting_date for r in rows] == [dt.date(2018, 11, 3), dt.date(2019, 4, 9)]
    assert rows[1].title == "Glass Orchard" and rows[1].author == "Tarn, Joss" and rows[0].proposed_by == "Orla"
    assert log.columns == ["club_id", "meeting_no", "meeting_date", "title", "author", "proposed_by", "location"]


def test_missing_header_fails(spark, scratch):
    with open(f"{scratch}/log.csv", "w", encoding="utf-8") as fh:
        fh.write("Held on,Novel\n6/2/2017,The Salt Road\n")
    with pytest.raises(ValueError):
        meetings_from_csv(spark, f"{scratch}/log.csv", 1, LOG_MAPPING)


def test_wide_sheet_with_bom(spark, scratch):
    # Made-up sheet with a byte-order mark and a blank cell.
    with open(f"{scratch}/sheet.csv", "w", encoding="utf-8") as fh:
        fh.write("﻿title,author,Orla,Pim\nThe Salt Road ,Ines Vela,2,\n")
    sheet = ingest_overlay(sheet_from_wide(read_csv_text(spark, f"{scratch}/sheet.csv"), 1))
    got = sorted((r.rater_name, r.rating) for r in sheet.collect())
    assert got == [("Orla", 2.0), ("Pim", None)]
    assert {r.title for r in sheet.collect()} == {"The Salt Road"}

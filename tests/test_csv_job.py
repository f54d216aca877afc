"""Standard CSV output, the batch job from CSV files, and the tables per club."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F
from panelspark.plans.from_csv import process_from_csv
from panelspark.plans.wide import wide_rows, write_club_files
from panelspark.tables import read_table

# Made-up texts that need care in CSV.
TEXTS = ['The "X", a tale', "a\rb", "a\nb", " lead", "trail ", "", "\\", 'x\\"y', '"', None, "naïve, 日本"]


def read_csv(pattern):
    rows = []
    for name in sorted(glob.glob(pattern)):
        with open(name, encoding="utf-8", newline="") as f:
            rows += list(csv.reader(f))[1:]
    return rows


def test_folder_without_csv_fails(spark, tiny_dir, scratch):
    with pytest.raises(Exception, match="holds no rows|PATH_NOT_FOUND"):
        process_from_csv(spark, scratch, scratch, scratch, read_table(spark, tiny_dir, "raters"), f"{scratch}/out")


def test_club_tables_have_a_column_per_rater(spark, scratch):
    # Two raters of club 1 share a name; club 2 has no registered rater.
    raters = spark.createDataFrame([(1, 11, "Bo", 1), (1, 12, "Al, Jr", 0), (1, 13, "Bo", 1), (3, 31, "Cy", 0)], "club_id long, rater_id long, display_name string, list_order int")
    rows = [(1, 2, "2020-05-01", "Late", {"Bo": 4.0, "Guest": 1.0}), (1, 1, None, 'Un"dated', {}), (2, 1, "2020-01-01", "Other", {"Guest": 2.0})]
    processed = spark.createDataFrame(rows, "club_id long, meeting_no long, meeting_date string, title string, ratings map<string,double>").withColumns(
        {"meeting_date": F.to_date("meeting_date"), **{c: F.lit(None).cast("string") for c in ("author", "proposed_by", "location", "title_right", "author_right")},
         "publication_year": F.lit(1990), "external_rating": F.lit(3.5), "pages": F.lit(None).cast("double"), "panel_mean": F.lit(4.0)})
    wide = wide_rows(processed, raters)
    got = {(r["club_id"], r["meeting_no"]): (r["rater_columns"], r["rater_ratings"]) for r in wide.collect()}
    assert got == {(1, 2): (["Al, Jr", "Bo", "Bo"], [None, 4.0, 4.0]), (1, 1): (["Al, Jr", "Bo", "Bo"], [None] * 3), (2, 1): ([], [])}
    write_club_files(wide, f"{scratch}/clubs")
    with open(f"{scratch}/clubs/club_1.csv", encoding="utf-8", newline="") as f:
        lines = list(csv.reader(f))
    assert lines[0][-5:] == ["pages", "Al, Jr", "Bo", "Bo", "panel_mean"]
    assert [line[3] for line in lines[1:]] == ['Un"dated', "Late"] and lines[2][-4:] == ["", "4.0", "4.0", "4.0"]
    assert len(read_csv(f"{scratch}/clubs/club_2.csv")) == 1

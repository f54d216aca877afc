"""Operators on small made-up rows: pivot, match kinds, sheet merge, correlation, ordering."""

from __future__ import annotations

import random

import pytest

from panelspark.operators.match import match_titles
from panelspark.operators.pivot import pivot_ratings, to_long, to_wide
from panelspark.plans import dashboard

COMBINED_DDL = ("club_id long, rater_id long, rater_name string, book_id long, title string, author string, rating double, "
                "external_rating double, publication_year long, pages long, shelf string, source_file string")
LOG_DDL = "club_id long, meeting_no long, meeting_date date, title string, author string, proposed_by string, location string"
SHEET_DDL = "club_id long, title string, author string, rater_name string, rating double"
RATERS_DDL = "rater_id long, club_id long, display_name string, list_order int, export_file string, active boolean"


def test_pivot_means(spark):
    rows = [
        (1, 1, "A", 7, "The Salt Road", "Ines Vela", 2.0, 3.25, 1987, 412, "read", "f1"),
        (1, 2, "B", 7, "The Salt Road", "Ines Vela", 3.0, 3.75, 1987, 398, "read", "f2"),
        (1, 3, "C", 8, "Lonely", "X", None, 3.0, None, None, "to-read", "f3"),
    ]
    items = {r.title: r for r in pivot_ratings(spark.createDataFrame(rows, COMBINED_DDL)).collect()}
    s = items["The Salt Road"]
    assert s.ratings == {"A": 2.0, "B": 3.0} and s.n_raters == 2 and s.panel_mean == 2.5
    assert s.external_rating == 3.5 and s.pages == 405.0
    lonely = items["Lonely"]
    assert lonely.ratings == {} and lonely.n_raters == 0 and lonely.panel_mean is None
    wide = to_wide(pivot_ratings(spark.createDataFrame(rows, COMBINED_DDL)), ["A", "B", "Z"]).filter("title = 'The Salt Road'")
    assert wide.select("A", "B", "Z").first() == (2.0, 3.0, None)


def _items(spark):
    rows = [
        (1, "The Salt Road", "Ines Vela", 1987, 3.5, 405.0, {"A": 4.0}, 1, 4.0),
        (1, "Glass Orchard", "Joss Tarn", 2003, 4.1, 188.0, {"A": 3.0}, 1, 3.0),
        (1, "glass orchard", "Mira Oss", 1964, 2.9, 96.0, {"B": 2.0}, 1, 2.0),
        (2, "The Salt Road", "Ines Vela", 1987, 3.5, 405.0, {}, 0, None),
    ]
    ddl = ("club_id long, title string, author string, publication_year long, external_rating double, pages double, "
           "ratings map<string,double>, n_raters long, panel_mean double")
    return spark.createDataFrame(rows, ddl)


def _log(spark):
    rows = [
        (1, 1, None, "the salt road", "Ines Vela", "A", None),
        (1, 2, None, "A Book Nobody Owns", "No One", "B", None),
        (1, 3, None, "GLASS ORCHARD", "Joss Tarn", "A", None),
        (1, 4, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, LOG_DDL)


@pytest.mark.parametrize(
    "how,expected",
    [("inner", 3), ("left", 5), ("right", 4), ("full", 6), ("semi", 2), ("anti", 2), ("cross", 12)],
)
def test_match_kinds(spark, how, expected):
    assert match_titles(_log(spark), _items(spark), how).count() == expected


def test_match_fans_out_and_ignores_null_titles(spark):
    inner = match_titles(_log(spark), _items(spark), "inner")
    assert sorted(r.meeting_no for r in inner.collect()) == [1, 3, 3]
    left = match_titles(_log(spark), _items(spark), "left").filter("meeting_no = 4").first()
    assert left.title_right is None


def test_correlation_edges(spark):
    raters = spark.createDataFrame(
        [(1, 1, "A", 0, "a", True), (2, 1, "B", 1, "b", True), (3, 1, "C", 2, "c", True), (4, 1, "D", 3, "d", True)],
        RATERS_DDL,
    )
    rows = []
    for i in range(6):
        ratings = {"A": float(1 + i % 5), "B": float(2 + i % 5), "C": 3.0}
        if i < 4:
            ratings["D"] = 2.0 + i
        rows.append((1, i, None, f"t{i}", "a", None, None, f"t{i}", "a", 2000, 4.0, 100.0, ratings, 3.0))
    ddl = ("club_id long, meeting_no long, meeting_date date, title string, author string, proposed_by string, "
           "location string, title_right string, author_right string, publication_year long, external_rating double, "
           "pages double, ratings map<string,double>, panel_mean double")
    ds = spark.createDataFrame(rows, ddl)
    pairs = {(r.rater_1, r.rater_2): r for r in dashboard.rater_pair_correlation(ds, raters).collect()}
    assert set(pairs) == {("A", "B"), ("A", "C"), ("B", "C")}  # D has only 4 ratings
    assert pairs[("A", "B")].computed and abs(pairs[("A", "B")].corr - 1.0) < 1e-12
    assert not pairs[("A", "C")].computed and pairs[("A", "C")].corr == 0.0  # C is constant
    matrix = dashboard.correlation_matrix(ds, raters)
    assert matrix.count() == 9
    assert {r.value for r in matrix.filter("row_rater = col_rater").collect()} == {1.0}


def _random_rows(spark, n, groups):
    rng = random.Random(3)
    rows = [(rng.randrange(groups), i, rng.choice([None, rng.random() * 5])) for i in range(n)]
    return spark.createDataFrame(rows, "g long, k long, v double")


def test_long_wide_round_trip(spark):
    items = _items(spark)
    long = to_long(items, ["club_id", "title", "author", "publication_year"])
    assert long.count() == 3

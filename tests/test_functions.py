"""Column expressions: text rules, number parsing, exact rounding, labels."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelspark.functions import labels as L
from panelspark.functions.text import WS_CHARS, collapse_space, parse_decimal, parse_mdy_date, parse_whole, trim_space


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("  The Long\tWay  Home ", "The Long Way Home"),
        ("a b", "a b"),
        ("plain", "plain"),
        ("   ", ""),
        ("Ünïcode  Ťitle", "Ünïcode Ťitle"),
    ],
)
def test_collapse_space(spark, raw, clean):
    assert one(spark, collapse_space, raw) == clean
    assert one(spark, collapse_space, clean) == clean  # normalising twice changes nothing


def test_every_white_space_character_is_removed(spark):
    texts = [t for c in WS_CHARS for t in (c, f"{c}a", f"a{c}", f"a{c}b", f"a {c}b", f"a{c} b", f"{c} a{c}{c}b {c}")] + ["", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", trim_space("v"), collapse_space("v")).collect()
    assert [tuple(r) for r in rows] == [(t, t and t.strip(), t and " ".join(t.split())) for t in texts]


def test_trim_keeps_inner_spacing(spark):
    assert one(spark, trim_space, "  a  b \t") == "a  b"


@pytest.mark.parametrize(
    "raw,value",
    [("0", 0.0), ("-1", -1.0), ("abc", None), ("", None), (None, None), ("3.5", 3.5), (" 4 ", 4.0),
     ("n/a", None), ("1e1", 10.0), (".5", 0.5)],
)
def test_parse_decimal(spark, raw, value):
    assert one(spark, parse_decimal, raw) == value


@pytest.mark.parametrize("raw,value", [("2006.0", 2006), ("x", None), ("", None), ("302", 302), ("3.5", None),
                                       ("unknown", None), (None, None)])
def test_parse_whole(spark, raw, value):
    assert one(spark, parse_whole, raw) == value


def test_parse_date_forms(spark):
    assert one(spark, parse_mdy_date, "03/07/2015") == dt.date(2015, 3, 7)
    assert one(spark, parse_mdy_date, "3/7/2015") == dt.date(2015, 3, 7)
    assert one(spark, parse_mdy_date, None) is None
    assert one(spark, parse_mdy_date, " ") is None


def test_parse_date_rejects_bad_text(spark):
    with pytest.raises(Exception):
        one(spark, parse_mdy_date, "2015-03-07")
    assert one(spark, lambda c: parse_mdy_date(c, strict=False), "13/45/2015") is None


def test_labels(spark):
    df = spark.createDataFrame(
        [(1959, 0, None, 3.0, 4.0, 1.0), (1960, 2, 0.5, 4.5, 4.0, 5.0), (1999, 3, 1.5, 3.5, 3.5, 2.5),
         (None, 4, 2.0, None, 3.0, 7.0)],
        "y long, n long, spread double, panel double, ext double, rating double",
    )
    rows = df.select(
        L.era_label(F.col("y")).alias("era"),
        L.consensus_label(F.col("n"), F.col("spread")).alias("cons"),
        L.compare_text(F.col("panel"), F.col("ext")).alias("cmp"),
        L.rating_color(F.col("rating")).alias("color"),
    ).collect()
    assert [r.era for r in rows] == ["Golden Age (pre-1960)", "New Wave (1960s-70s)", "Cyberpunk Era (1980s-90s)",
                                     "Modern (2000+)"]
    assert [r.cons for r in rows] == ["No ratings", "High consensus", "Good agreement", "Mixed opinions"]
    assert [r.cmp for r in rows] == ["lower by 1.00", "higher by 0.50", "match", None]
    assert [r.color for r in rows] == ["rgba(255, 0, 0, 0.3)", "rgba(0, 255, 0, 0.3)", "rgba(159, 95, 0, 0.3)",
                                       "rgba(0, 255, 0, 0.3)"]


def test_texts(spark):
    df = spark.createDataFrame(
        [(dt.date(2015, 3, 7), dt.date(2026, 5, 9), "Ana", 4, 0), (dt.date(2020, 1, 1), dt.date(2020, 3, 1), "A Very Long Proposer Name", 12, 1)],
        "a date, b date, name string, n long, days int",
    )
    rows = df.select(
        L.duration_text(F.col("a"), F.col("b")).alias("dur"),
        L.dotted_line(F.col("name"), F.col("n")).alias("line"),
        L.long_date_text(F.col("a")).alias("long"),
        L.short_date_text(F.col("a")).alias("short"),
        L.countdown_text(L.short_date_text(F.col("a")), F.col("days") == 0, F.col("days")).alias("cd"),
    ).collect()
    assert rows[0].dur == "11y 2m" and rows[1].dur == "2m"
    assert rows[0].line == "- Ana............ 4 books"
    assert rows[1].line == "- A Very Long Proposer Name 12 books"
    assert rows[0].long == "March 07, 2015" and rows[0].short == "Mar 07"
    assert rows[0].cd == "Mar 07 (TODAY)" and rows[1].cd == "Jan 01 (1 days ago)"

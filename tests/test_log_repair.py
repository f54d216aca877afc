"""Titles within a few edits, and the books that unmatched meetings meant, against plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from panelspark.operators.near_titles import near_titles, plain_title
from panelspark.plans import jobs
from panelspark.plans.log_repair_sql import IDENTIFY_UNMATCHED_SQL
from tests.compare import assert_same
from tests.conftest import duck


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_finds_every_near_pair(spark, edits):
    draw = random.Random(edits)
    texts = ["".join(draw.choices("abé", k=draw.randrange(0, 9))) for _ in range(150)]
    left = [(draw.choice("xy"), t) for t in texts[:70]] + [(None, "a"), ("x", None)]
    right = [(draw.choice("xy"), t) for t in texts[50:]] + [(None, "a"), ("x", None)]
    schema = "author string, title string"
    got = near_titles(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), edits).collect()
    want = {(a, s, t, distance(s, t)) for a, s in left for b, t in right if a and a == b and s is not None and t is not None and distance(s, t) <= edits}
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_series_names_are_cut(spark):
    titles = ["The  Salt ROAD (Coast, #2)", "(all in brackets)", "One (two) three", "Ends here )", "A (b) (c)", None]
    rows = spark.createDataFrame([(t,) for t in titles], "title string").select(plain_title("title")).collect()
    assert [r[0] for r in rows] == ["the salt road", "(all in brackets)", "one (two) three", "ends here )", "a (b)", None]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_unmatched_meetings_find_their_books(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = jobs.identify_unmatched(spark, path)
    assert found.count() > 0
    assert_same(found, duck(path), IDENTIFY_UNMATCHED_SQL)

"""Correlations at the end of each year against the correlation of all rows up to then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.plans import dashboard, jobs
from panelspark.tables import read_table
from tests.compare import rows_of_spark


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_year_equals_a_full_run_up_to_it(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows, raters = jobs.dashboard_rows(spark, path), read_table(spark, path, "raters")
    history = jobs.rater_correlation_history(spark, path).persist()
    for year in (2023, 2027):
        seen = rows.where(F.year("meeting_date") <= year)
        full = dashboard.rater_pair_correlation(seen, raters).withColumn("corr", F.round("corr", 6))
        clubs = rows.where(F.year("meeting_date") == year).select("club_id").distinct()
        want = rows_of_spark(full.join(clubs, "club_id", "left_semi"))
        got = rows_of_spark(history.where(F.col("year") == year).drop("year"))
        assert len(got) == len(want) > 0
        for a, b in zip(got, want):
            assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], abs=2e-6)

"""Dashboard questions on small made-up rows with the awkward cases spelled out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelspark.plans import dashboard

ROWS_DDL = ("club_id long, meeting_no long, meeting_date date, title string, author string, proposed_by string, "
            "location string, title_right string, author_right string, publication_year long, external_rating double, "
            "pages double, ratings map<string,double>, panel_mean double")
RATERS_DDL = "rater_id long, club_id long, display_name string, list_order int, export_file string, active boolean"


def make_rows(spark, specs):
    """specs: (meeting_no, date, year, ratings, panel_mean, proposer)"""
    rows = [
        (1, no, d, f"Book {no}", "Au", prop, None, f"Book {no}", "Au", year, 3.5, 200.0, ratings, panel)
        for no, d, year, ratings, panel, prop in specs
    ]
    return spark.createDataFrame(rows, ROWS_DDL)


def raters(spark):
    return spark.createDataFrame(
        [(1, 1, "Ana", 0, "a.csv", True), (2, 1, "Ben", 1, "b.csv", True), (3, 1, "Cy", 2, None, False)], RATERS_DDL
    )


def test_rows_with_zero_one_two_ratings(spark):
    rows = make_rows(spark, [
        (1, dt.date(2020, 1, 1), 1950, {}, None, "Ana"),
        (2, dt.date(2020, 2, 1), 1955, {"Ana": 4.0}, 4.0, "Ana"),
        (3, dt.date(2020, 3, 1), None, {"Ana": 2.0, "Ben": 4.0, "Guest": 1.0}, 3.0, None),
    ])
    spread = {r.meeting_no: r for r in dashboard.item_rating_spread(rows, raters(spark)).collect()}
    assert (spread[1].n_rated, spread[1].rating_std, spread[1].rating_spread) == (0, None, None)
    assert (spread[2].n_rated, spread[2].rating_std, spread[2].rating_spread) == (1, None, 0.0)
    assert spread[3].n_rated == 2 and abs(spread[3].rating_std - 2 ** 0.5) < 1e-12 and spread[3].rating_spread == 2.0
    era = {r.meeting_no: r for r in dashboard.era_comparison(rows).collect()}
    assert (era[3].era_mean, era[3].above_era) == (0.0, False)  # unknown year
    assert era[1].era_mean == 4.0 and era[1].above_era is False  # no own rating
    insights = {r.meeting_no: r for r in dashboard.item_insights(rows, raters(spark)).collect()}
    assert insights[3].era_label == "Modern (2000+)" and insights[1].consensus == "No ratings"
    decades = dashboard.items_per_decade(rows).collect()
    assert sorted((r.decade_label, r.n_rows) for r in decades) == [("1950s", 2)]
    profile = {r.meeting_no: r for r in dashboard.item_profile(rows, raters(spark)).collect()}
    assert (profile[1].avg_rating, profile[1].n_rated, profile[1].n_raters) == (0.0, 0, 3)


def test_half_steps_in_histograms(spark):
    rows = make_rows(spark, [(1, dt.date(2020, 1, 1), 2000, {"Ana": 3.5}, 3.5, "Ana"),
                             (2, dt.date(2020, 1, 2), 2000, {"Ana": 5.0}, 5.0, "Ana")])
    exact = dashboard.rating_histogram_exact(rows, raters(spark)).first()
    assert (exact.n3, exact.n4, exact.n5) == (0, 0, 1)
    binned = {r.bin: r.n_values for r in dashboard.rating_histogram_binned(rows, raters(spark)).collect()}
    assert binned == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_proposer_rules(spark):
    specs = [(i, dt.date(2020, 1, i), 2000, {"Ana": 3.0}, 3.0, None) for i in range(1, 4)]
    specs += [(4, dt.date(2020, 1, 4), 2000, {}, None, "Ana")]
    specs += [(5, dt.date(2020, 1, 5), 2000, {"Ana": 3.0}, 3.0, "Visitor")]
    rows = make_rows(spark, specs)
    stats = {r.proposed_by: r for r in dashboard.proposer_stats(rows, raters(spark)).collect()}
    assert set(stats) == {None, "Ana"}  # null group kept with 3 rated; active Ana kept with none rated
    assert stats["Ana"].n_rated == 0 and stats["Ana"].mean_panel is None
    active = {r.proposed_by: r.n_proposed for r in dashboard.active_proposers(rows, raters(spark)).collect()}
    assert active == {"Ana": 1}  # null never; Visitor has too few; Ana has an export file


def test_next_meeting_cases(spark):
    day = dt.date(2027, 1, 1)
    past_only = make_rows(spark, [(1, dt.date(2026, 5, 1), 2000, {}, None, None), (2, dt.date(2026, 12, 30), 2000, {}, None, None)])
    row = dashboard.next_meeting(past_only, day).first()
    assert (row.meeting_no, row.upcoming, row.days, row.countdown_text) == (2, False, 2, "Dec 30 (2 days ago)")
    future = make_rows(spark, [(1, dt.date(2027, 1, 1), 2000, {}, None, None), (2, dt.date(2027, 3, 7), 2000, {}, None, None)])
    row = dashboard.next_meeting(future, day).first()
    assert (row.meeting_no, row.upcoming, row.countdown_text, row.year_text, row.pages_text) == (
        1, True, "Jan 01 (TODAY)", "2000", "200")
    past = dashboard.past_items(future, day).collect()
    assert sorted((r.meeting_no, r.recency) for r in past) == [(1, 2), (2, 1)]  # no past rows: all, newest first


def test_trend_needs_two_dates(spark):
    one = make_rows(spark, [(1, dt.date(2020, 1, 1), 2000, {"Ana": 3.0}, 3.0, None),
                            (2, dt.date(2020, 1, 1), 2000, {"Ana": 4.0}, 4.0, None)])
    assert dashboard.panel_trend(one).count() == 0
    two = make_rows(spark, [(1, dt.date(2020, 1, 1), 2000, {"Ana": 3.0}, 3.0, None),
                            (2, dt.date(2020, 1, 11), 2000, {"Ana": 4.0}, 4.0, None)])
    fit = {r.meeting_no: r for r in dashboard.panel_trend(two).collect()}
    assert abs(fit[1].slope_per_day - 0.1) < 1e-12 and abs(fit[2].fitted - 4.0) < 1e-9


def test_rank_tolerance(spark):
    rows = make_rows(spark, [(1, dt.date(2020, 1, 1), 2000, {}, 4.0, None), (2, dt.date(2020, 1, 2), 2000, {}, 3.9995, None),
                             (3, dt.date(2020, 1, 3), 2000, {}, 3.5, None), (4, dt.date(2020, 1, 4), 2000, {}, None, None)])
    got = {r.meeting_no: (r.position, r.percentile) for r in dashboard.item_rank_percentile(rows).collect()}
    assert got == {1: (1, 100), 2: (1, 100), 3: (3, 50), 4: (None, None)}


def test_approximate_quartiles_rank_bound(spark):
    import math
    import random

    rng = random.Random(11)
    specs = [(i, dt.date(2020, 1, 1), 2000, {"Ana": 3.0}, round(rng.uniform(1, 5), 3), "Big") for i in range(1, 2001)]
    rows = make_rows(spark, specs)
    got = dashboard.approx_proposer_quantiles(rows, raters(spark)).filter(F.col("proposed_by") == "Big").first()
    values = sorted(s[4] for s in specs)
    n = len(values)
    assert got.n == n
    for p, v in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_rater_statistics_by_hand(spark):
    """Guests and null entries don't count; zeros count in the plain statistics only."""
    rows = make_rows(spark, [
        (1, dt.date(2020, 1, 1), 1950, {"Ana": 2.0, "Ben": 5.0, "Guest": 1.0}, 3.5, None),
        (2, dt.date(2020, 2, 1), 1955, {"Ana": 4.0, "Ben": None}, 4.0, None),
        (3, dt.date(2020, 3, 1), 1960, {"Ana": 0.0}, None, None),
    ])
    stats = {r.rater_name: r for r in dashboard.rater_stats(rows, raters(spark)).collect()}
    assert set(stats) == {"Ana", "Ben"}
    assert (stats["Ana"].n, stats["Ana"].mean_rating, stats["Ana"].std_rating) == (3, 2.0, 2.0)
    assert (stats["Ana"].min_rating, stats["Ana"].max_rating) == (0.0, 4.0)
    assert (stats["Ben"].n, stats["Ben"].mean_rating, stats["Ben"].std_rating) == (1, 5.0, None)
    order = dashboard.rater_order(rows, raters(spark)).orderBy("position").collect()
    assert [(r.rater_name, r.mean_rating, r.color_score) for r in order] == [("Ana", 3.0, 0.5), ("Ben", 5.0, 1.0)]
    exact = {r.rater_name: r for r in dashboard.rating_histogram_exact(rows, raters(spark)).collect()}
    assert [exact["Ana"][f"n{k}"] for k in range(1, 6)] == [0, 1, 0, 1, 0]
    assert dashboard.headline_metrics(rows, raters(spark)).first().most_active == "Ana"


def test_rater_statistics_combine_before_the_registry_join(spark):
    rows = make_rows(spark, [(1, dt.date(2020, 1, 1), 1950, {"Ana": 2.0}, 2.0, None)])
    plan = dashboard.rater_stats(rows, raters(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Generate explode"), "the join must take aggregated rows"

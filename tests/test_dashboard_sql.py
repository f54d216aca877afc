"""Dashboard questions against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from panelspark.plans import dashboard_sql
from panelspark.plans import jobs
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("rater_stats", jobs.rater_stats, dashboard_sql.RATER_STATS_SQL),
    ("rater_order", jobs.rater_order, dashboard_sql.RATER_ORDER_SQL),
    ("rating_histogram_exact", jobs.rating_histogram_exact, dashboard_sql.RATING_HISTOGRAM_EXACT_SQL),
    ("rating_histogram_binned", jobs.rating_histogram_binned, dashboard_sql.RATING_HISTOGRAM_BINNED_SQL),
    ("unpivot_ratings", jobs.unpivot_ratings, dashboard_sql.UNPIVOT_RATINGS_SQL),
    ("rating_distribution", jobs.rating_distribution, dashboard_sql.RATING_DISTRIBUTION_SQL),
    ("headline_metrics", jobs.headline_metrics, dashboard_sql.HEADLINE_METRICS_SQL),
    ("meetings_per_year", jobs.meetings_per_year, dashboard_sql.MEETINGS_PER_YEAR_SQL),
    ("meetings_per_month", jobs.meetings_per_month, dashboard_sql.MEETINGS_PER_MONTH_SQL),
    ("items_per_decade", jobs.items_per_decade, dashboard_sql.ITEMS_PER_DECADE_SQL),
    ("item_rating_spread", jobs.item_rating_spread, dashboard_sql.ITEM_RATING_SPREAD_SQL),
    ("item_profile", jobs.item_profile, dashboard_sql.ITEM_PROFILE_SQL),
    ("item_rank_percentile", jobs.item_rank_percentile, dashboard_sql.ITEM_RANK_PERCENTILE_SQL),
    ("item_deep_dive", jobs.item_deep_dive, dashboard_sql.ITEM_DEEP_DIVE_SQL),
    ("ranking_table", jobs.ranking_table, dashboard_sql.RANKING_TABLE_SQL),
    ("discrepancy_list", jobs.discrepancy_list, dashboard_sql.DISCREPANCY_LIST_SQL),
    ("top_polarising", jobs.top_polarising, dashboard_sql.TOP_POLARISING_SQL),
    ("past_items", jobs.past_items, dashboard_sql.PAST_ITEMS_SQL),
    ("next_meeting", jobs.next_meeting, dashboard_sql.NEXT_MEETING_SQL),
    ("era_comparison", jobs.era_comparison, dashboard_sql.ERA_COMPARISON_SQL),
    ("item_insights", jobs.item_insights, dashboard_sql.ITEM_INSIGHTS_SQL),
    ("voter_text_by_item", jobs.voter_text_by_item, dashboard_sql.VOTER_TEXT_BY_ITEM_SQL),
    ("rater_item_matrix", jobs.rater_item_matrix, dashboard_sql.RATER_ITEM_MATRIX_SQL),
    ("scatter_data", jobs.scatter_data, dashboard_sql.SCATTER_DATA_SQL),
    ("active_proposers", jobs.active_proposers, dashboard_sql.ACTIVE_PROPOSERS_SQL),
    ("proposer_count_lines", jobs.proposer_count_lines, dashboard_sql.PROPOSER_COUNT_LINES_SQL),
    ("proposer_stats", jobs.proposer_stats, dashboard_sql.PROPOSER_STATS_SQL),
    ("proposer_box_stats", jobs.proposer_box_stats, dashboard_sql.PROPOSER_BOX_STATS_SQL),
    ("rater_pair_correlation", jobs.rater_pair_correlation, dashboard_sql.RATER_PAIR_CORRELATION_SQL),
    ("correlation_matrix", jobs.correlation_matrix, dashboard_sql.CORRELATION_MATRIX_SQL),
    ("shared_items_per_pair", jobs.shared_items_per_pair, dashboard_sql.SHARED_ITEMS_PER_PAIR_SQL),
    ("panel_trend", jobs.panel_trend, dashboard_sql.PANEL_TREND_SQL),
    ("rolling_panel_mean", jobs.rolling_panel_mean, dashboard_sql.ROLLING_PANEL_MEAN_SQL),
    ("rolling_panel_mean_global", jobs.rolling_panel_mean_global, dashboard_sql.ROLLING_PANEL_MEAN_GLOBAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_question_matches_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)

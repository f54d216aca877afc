"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables (parquet, one file or folder per
table) and returns a lazy DataFrame; the caller writes or collects it.  The
batch parts, the dashboard rows and the pair statistics are built once per
session and folder and shared by the jobs that need them (materialised in
the session's checkpoint folder); :func:`forget` drops them after the tables
have changed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import correlation as corr_ops
from panelspark.operators import similar_clubs as clubs
from panelspark.operators.correlation_history import correlation_history, yearly_sums
from panelspark.operators.match import match_report, match_titles
from panelspark.operators.pivot import pivot_ratings as build_items
from panelspark.plans import batch, books, complete, dashboard, log_repair, predictions, publish, wide
from panelspark.plans import input_problems as problems
from panelspark.sources import exports, meetings, overlay, registry, repair
from panelspark.session import materialise, scratch_folder, session_id
from panelspark.tables import read_table

# Reporting day of the dated questions (next meeting, past items), fixed so
# that reruns give the same answer.
REPORT_DAY = dt.date(2027, 1, 1)

_BATCH: dict[tuple[str, str], "SharedBatch"] = {}
_ROWS: dict[tuple[str, str], DataFrame] = {}
_PAIRS: dict[tuple[str, str], "corr_ops.PairCorrelation"] = {}


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return (session_id(spark), folder.rstrip("/"))


class SharedBatch:
    """The batch job's parts for one set of tables, each materialised on first use.

    The combined rows, items, meeting log and merged rows feed several
    outputs (combined, processed, unmatched, matches, sheet origin,
    dashboard), so each is written once to the checkpoint folder instead of
    being recomputed by every job that needs it.
    """

    def __init__(self, tables: batch.RatingTables):
        self.tables = tables

    @cached_property
    def combined(self) -> DataFrame:
        return materialise(self._ingested())

    @cached_property
    def items(self) -> DataFrame:
        return materialise(build_items(self.combined))

    def build_items_directly(self) -> None:
        """Build the items without storing the combined rows first, for a run that needs these for nothing else."""
        self.items = materialise(build_items(self._ingested()))

    def _ingested(self) -> DataFrame:
        return exports.ingest_library_exports(self.tables.library_exports, self.tables.raters)

    @cached_property
    def meeting_log(self) -> DataFrame:
        return materialise(meetings.ingest_meeting_log(self.tables.meetings))

    @cached_property
    def merged(self) -> DataFrame:
        sheet = overlay.ingest_overlay(self.tables.overlay_ratings)
        return materialise(batch.merged_rows(self.meeting_log, self.items, sheet, self.tables.raters))

    @property
    def processed(self) -> DataFrame:
        return self.merged.select(*batch.PROCESSED_COLUMNS)

    @property
    def unmatched(self) -> DataFrame:
        return match_titles(self.meeting_log, self.items, "anti")


class CompletedBatch(SharedBatch):
    """The batch job's parts with the ratings of raters whose export exists only as a messy file."""

    def __init__(self, clean: SharedBatch, lines: DataFrame):
        super().__init__(clean.tables)
        self.clean = clean
        self.lines = lines

    @cached_property
    def combined(self) -> DataFrame:
        repaired = repair.repair_quoted_exports(self.lines).unionByName(repair.resep_semicolon_exports(self.lines))
        return materialise(exports.with_repaired_exports(self.clean.combined, repaired, self.tables.raters))

    @property
    def meeting_log(self) -> DataFrame:
        return self.clean.meeting_log


def completed_result(spark: SparkSession, folder: str) -> CompletedBatch:
    return CompletedBatch(batch_result(spark, folder), read_table(spark, folder, "export_text"))


def batch_result(spark: SparkSession, folder: str) -> SharedBatch:
    key = _key(spark, folder)
    if key not in _BATCH:
        _BATCH[key] = SharedBatch(batch.RatingTables.load(spark, folder))
    return _BATCH[key]


def forget(spark: SparkSession, folder: str) -> None:
    """Drop the shared parts built for ``folder`` in this session, so the next job reads the tables again."""
    key = _key(spark, folder)
    for cache in (_BATCH, _ROWS, _PAIRS):
        cache.pop(key, None)


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard rows: the dated rows of the materialised processed table (a pushed-down filter)."""
    key = _key(spark, folder)
    if key not in _ROWS:
        _ROWS[key] = dashboard.dashboard_dataset(batch_result(spark, folder).processed)
    return _ROWS[key]


def _raters(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).tables.raters


# ---------------------------------------------------------------- sources


def ingest_library_exports(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).combined


def ingest_read_shelf(spark: SparkSession, folder: str) -> DataFrame:
    return exports.ingest_read_shelf(read_table(spark, folder, "library_exports"))


def ingest_meeting_log(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).meeting_log


def ingest_overlay(spark: SparkSession, folder: str) -> DataFrame:
    return overlay.ingest_overlay(read_table(spark, folder, "overlay_ratings"))


def unmapped_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.unmapped_export_files(read_table(spark, folder, "library_exports"), _raters(spark, folder))


def export_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_validation_report(read_table(spark, folder, "library_exports"))


def rater_file_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return registry.rater_file_mapping(_raters(spark, folder))


def active_raters(spark: SparkSession, folder: str) -> DataFrame:
    return registry.active_raters(_raters(spark, folder))


def normalise_titles(spark: SparkSession, folder: str) -> DataFrame:
    from panelspark.sources.titles import normalise_titles as build

    return build(read_table(spark, folder, "library_exports"), read_table(spark, folder, "meetings"))


def repair_quoted_exports(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_quoted_exports(read_table(spark, folder, "export_text"))


def repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per quoted-record file: records kept and records dropped for a wrong field count."""
    return repair.repair_report(read_table(spark, folder, "export_text"))


def resep_semicolon_exports(spark: SparkSession, folder: str) -> DataFrame:
    return repair.resep_semicolon_exports(read_table(spark, folder, "export_text"))


def ingest_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Combined rows of every registered rater, also of those whose export exists only as a messy file."""
    return completed_result(spark, folder).combined


# ---------------------------------------------------------------- batch job


def pivot_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).items


def process_club_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).processed


def process_all_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The processed club table with the ratings of repaired exports included, written with its two side outputs."""
    paths = batch.write_outputs(completed_result(spark, folder), scratch_folder(spark, "all-exports"))
    return spark.read.parquet(paths["processed"])


def processed_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The processed rows with a place for every registered rater, also written as one spreadsheet file per club."""
    rows = materialise(wide.wide_rows(batch_result(spark, folder).processed, _raters(spark, folder)))
    wide.write_club_files(rows, scratch_folder(spark, "club-tables"))
    return rows


def unmatched_meetings(spark: SparkSession, folder: str) -> DataFrame:
    return batch_result(spark, folder).unmatched


def identify_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """The books that meetings without a match can have meant, by author and nearly equal title."""
    b = batch_result(spark, folder)
    return log_repair.identify_unmatched(b.unmatched, b.combined)


def complete_club_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every meeting once with its book; also written by meeting date, next to the meetings that still have no book."""
    b = batch_result(spark, folder)
    table = materialise(complete.complete_club_table(
        b.meeting_log, b.combined, identify_unmatched(spark, folder), overlay.ingest_overlay(b.tables.overlay_ratings), b.tables.raters))
    out = scratch_folder(spark, "complete")
    batch.save(table.orderBy(F.col("meeting_date").asc_nulls_first(), "club_id", "meeting_no"), f"{out}/processed")
    batch.save(table.where("book_id is null"), f"{out}/unmatched")
    return table


def input_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Everything in the input that the batch job silently drops or doubles."""
    b = batch_result(spark, folder)
    return problems.input_problems(
        b.tables.raters, b.tables.library_exports, read_table(spark, folder, "export_text"), unmapped_export_files(spark, folder),
        b.meeting_log, b.unmatched, b.processed, overlay.ingest_overlay(b.tables.overlay_ratings))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return batch.run_summary(batch_result(spark, folder))


def dashboard_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_rows(spark, folder)


def _match(spark: SparkSession, folder: str, how: str) -> DataFrame:
    b = batch_result(spark, folder)
    return match_report(b.meeting_log, b.items, how)


def match_titles_inner(spark: SparkSession, folder: str) -> DataFrame:
    return _match(spark, folder, "inner")


def match_titles_right(spark: SparkSession, folder: str) -> DataFrame:
    return _match(spark, folder, "right")


def match_titles_full(spark: SparkSession, folder: str) -> DataFrame:
    return _match(spark, folder, "full")


def match_titles_cross(spark: SparkSession, folder: str) -> DataFrame:
    return _match(spark, folder, "cross")


def match_titles_semi(spark: SparkSession, folder: str) -> DataFrame:
    b = batch_result(spark, folder)
    return match_titles(b.meeting_log, b.items, "semi")


def merge_overlay(spark: SparkSession, folder: str) -> DataFrame:
    from panelspark.operators.overlay_merge import sheet_origin

    return sheet_origin(batch_result(spark, folder).merged)


# ---------------------------------------------------------------- dashboard questions


def _rows_raters(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return dashboard_rows(spark, folder), _raters(spark, folder)


def active_proposers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.active_proposers(batch_result(spark, folder).processed, _raters(spark, folder))


def proposer_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.proposer_count_lines(active_proposers(spark, folder))


def proposer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.proposer_stats(*_rows_raters(spark, folder))


def proposer_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.proposer_box_stats(*_rows_raters(spark, folder))


def approx_proposer_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.approx_proposer_quantiles(*_rows_raters(spark, folder))


def rater_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rater_stats(*_rows_raters(spark, folder))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.headline_metrics(*_rows_raters(spark, folder))


def pair_correlation(spark: SparkSession, folder: str) -> corr_ops.PairCorrelation:
    """Pair statistics shared by the three correlation questions, materialised once per session and folder."""
    key = _key(spark, folder)
    if key not in _PAIRS:
        pc = dashboard.pair_correlation(*_rows_raters(spark, folder))
        _PAIRS[key] = corr_ops.PairCorrelation(
            pairs=materialise(pc.pairs), pair_rows=pc.pair_rows, eligible=pc.eligible
        )
    return _PAIRS[key]


def rater_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pair_correlation(spark, folder).pairs


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return corr_ops.correlation_matrix(pair_correlation(spark, folder))


def shared_items_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return corr_ops.shared_items(pair_correlation(spark, folder), dashboard.SHARED_ITEM_COLUMNS)


def rater_correlation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rater pair's correlation as it stood at the end of each year; the yearly sums behind it are stored first."""
    rows, raters = _rows_raters(spark, folder)
    counts, sums = map(materialise, yearly_sums(rows, raters))
    years = rows.select("club_id", F.year("meeting_date").alias("year")).distinct()
    return correlation_history(years, counts, sums)


def panel_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.panel_trend(dashboard_rows(spark, folder))


def rolling_panel_mean(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rolling_panel_mean(dashboard_rows(spark, folder), by_club=True)


def rolling_panel_mean_global(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rolling_panel_mean(dashboard_rows(spark, folder), by_club=False)


def item_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.item_profile(*_rows_raters(spark, folder))


def item_rank_percentile(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.item_rank_percentile(dashboard_rows(spark, folder))


def ranking_table(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.ranking_table(dashboard_rows(spark, folder))


def next_meeting(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.next_meeting(dashboard_rows(spark, folder), REPORT_DAY)


def era_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.era_comparison(dashboard_rows(spark, folder))


def item_insights(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.item_insights(*_rows_raters(spark, folder))


def discrepancy_list(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.discrepancy_list(dashboard_rows(spark, folder))


def top_polarising(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_polarising(*_rows_raters(spark, folder))


def past_items(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.past_items(dashboard_rows(spark, folder), REPORT_DAY)


def voter_text_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.voter_text_by_item(*_rows_raters(spark, folder))


def rater_item_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rater_item_matrix(*_rows_raters(spark, folder))


def item_deep_dive(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.item_deep_dive(*_rows_raters(spark, folder))


def meetings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.meetings_per_month(dashboard_rows(spark, folder))


def meetings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.meetings_per_year(dashboard_rows(spark, folder))


def items_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.items_per_decade(dashboard_rows(spark, folder))


def item_rating_spread(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.item_rating_spread(*_rows_raters(spark, folder))


def rater_order(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rater_order(*_rows_raters(spark, folder))


def rating_histogram_exact(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rating_histogram_exact(*_rows_raters(spark, folder))


def rating_histogram_binned(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rating_histogram_binned(*_rows_raters(spark, folder))


def unpivot_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.unpivot_ratings(dashboard_rows(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.rating_distribution(dashboard_rows(spark, folder))


def scatter_data(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.scatter_data(dashboard_rows(spark, folder))


# ---------------------------------------------------------------- books of all clubs


def predict_unrated(spark: SparkSession, folder: str) -> DataFrame:
    """How each rater would rate the books that they have but didn't rate."""
    return predictions.predict_unrated(batch_result(spark, folder).combined)


def decade_rating_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of the books' mean ratings by publication decade."""
    return books.decade_rating_box_stats(batch_result(spark, folder).combined)


def next_reads(spark: SparkSession, folder: str) -> DataFrame:
    """For each club the ten books that most of its raters want to read next."""
    b = batch_result(spark, folder)
    return books.next_reads(b.combined, b.meeting_log)


def similar_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """For each club the ten clubs whose ratings are most like its own."""
    return clubs.similar_clubs(batch_result(spark, folder).combined)


# ---------------------------------------------------------------- all dashboard tables

DASHBOARD_TABLES = [
    headline_metrics, next_meeting, past_items, item_deep_dive, ranking_table, rater_item_matrix, rater_stats, proposer_stats, proposer_box_stats,
    meetings_per_year, items_per_decade, scatter_data, rolling_panel_mean, panel_trend, correlation_matrix, shared_items_per_pair, top_polarising, discrepancy_list,
]


def publish_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compute the tables of all dashboard pages from one state of the input, write them and publish them together."""
    forget(spark, folder)
    batch_result(spark, folder).build_items_directly()
    pair_correlation(spark, folder)  # with the processed rows, which all tables share
    tables = {table.__name__: partial(table, spark, folder) for table in DASHBOARD_TABLES}
    return publish.publish(spark, tables, out or scratch_folder(spark, "dashboard"))


# ---------------------------------------------------------------- streaming


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the export rows as a stream (all files found now), then read the combined table back."""
    from panelspark.streaming.common import run_to_end
    from panelspark.streaming.export_ingest import read_combined, start_export_ingest

    root = scratch_folder(spark, "stream-export-ingest")
    query = start_export_ingest(spark, folder, "library_exports.parquet", _raters(spark, folder), f"{root}/out",
                                f"{root}/checkpoint")
    run_to_end(query)
    return read_combined(spark, f"{root}/out")


def stream_meeting_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-club yearly meeting counts kept by a stream over the log rows."""
    from panelspark.streaming.common import run_to_end
    from panelspark.streaming.meeting_activity import read_activity, start_meeting_activity

    root = scratch_folder(spark, "stream-meeting-activity")
    query = start_meeting_activity(spark, folder, "meetings.parquet", f"{root}/out", f"{root}/checkpoint")
    run_to_end(query)
    return read_activity(spark, f"{root}/out")


def stream_club_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The processed club table kept current by streams of export, log and sheet rows."""
    from panelspark.plans.batch import ROW_KEY
    from panelspark.streaming.club_ratings import read_processed, start_club_ratings
    from panelspark.streaming.common import run_to_end

    root = scratch_folder(spark, "stream-club-ratings")
    query = start_club_ratings(spark, folder, _raters(spark, folder), f"{root}/out", f"{root}/checkpoint")
    run_to_end(query)
    return read_processed(spark, f"{root}/out").select(*ROW_KEY, "panel_mean", "ratings")

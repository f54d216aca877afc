"""Dashboard questions over the processed rows that have a meeting date.

``dashboard_dataset`` is the dated rows of the processed table; the jobs
materialise the processed table once (a parquet table in the checkpoint
folder) and every question reads it with column pruning and the date filter
pushed into the scan.  Questions answer for every club and
every row at once.  Per-row statistics are array expressions evaluated in
place; per-club orderings use :mod:`panelspark.operators.ordering`, so a
club holding most rows never becomes a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import labels as L
from panelspark.functions.numeric import format_fixed, round_half_even
from panelspark.operators import correlation as corr_ops
from panelspark.operators.ordering import rank_in_groups, trailing_mean
from panelspark.operators.rows import (
    array_mean,
    array_spread,
    array_std,
    stats_by_rater,
    with_roster,
    with_values,
)
from panelspark.plans.batch import ROW_KEY
from panelspark.session import materialise



def key_order() -> list[Column]:
    """Tie-break on the row key after the club: ascending, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ROW_KEY[1:]]


def dashboard_dataset(processed: DataFrame) -> DataFrame:
    """Processed rows that have a meeting date (lazy)."""
    return processed.filter(F.col("meeting_date").isNotNull())


def _as_of(as_of: str | dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


# ---------------------------------------------------------------- rater statistics


def rater_stats(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Per club and registered rater: n, mean, sample std, min and max of their entries."""
    return stats_by_rater(
        rows, raters,
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    ).drop("list_order")


def rater_order(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Raters by mean rating (zeros skipped), with a 0-1 colour score and their position."""
    means = stats_by_rater(rows, raters, F.avg("rating").alias("mean_rating"), skip_zero=True)
    w = Window.partitionBy("club_id").orderBy(F.col("mean_rating").asc(), F.col("rater_name").asc())
    return means.select(
        "club_id",
        "rater_name",
        "mean_rating",
        L.clamp01((F.col("mean_rating") - 2) / 2).alias("color_score"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def rating_histogram_exact(rows: DataFrame, raters: DataFrame) -> DataFrame:
    return stats_by_rater(
        rows, raters, *[F.count(F.when(F.col("rating") == k, F.lit(1))).alias(f"n{k}") for k in range(1, 6)]
    ).drop("list_order")


def rating_histogram_binned(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Five unit bins centred on 1..5 (bin 5 also holds 5.5); every bin listed for every rater."""
    v = F.col("rating")
    in_range = (v >= 0.5) & (v <= 5.5)
    bin_of = F.when(in_range, F.when(v >= 4.5, 5).when(v >= 3.5, 4).when(v >= 2.5, 3).when(v >= 1.5, 2).otherwise(1))
    counts = stats_by_rater(
        rows, raters, *[F.count(F.when(bin_of == k, F.lit(1))).alias(f"b{k}") for k in range(1, 6)], skip_zero=True
    )
    bins = F.array(*[F.struct(F.lit(k).alias("bin"), F.col(f"b{k}").alias("n_values")) for k in range(1, 6)])
    return counts.select("club_id", "rater_name", F.explode(bins).alias("_b")).select(
        "club_id", "rater_name", "_b.bin", "_b.n_values"
    )


def unpivot_ratings(rows: DataFrame) -> DataFrame:
    """One row per (row, map entry) with a non-null, non-zero value; sheet-only names included."""
    return rows.select(*ROW_KEY, "meeting_date", F.explode("ratings").alias("rater_name", "rating")).filter(
        F.col("rating").isNotNull() & (F.col("rating") != 0)
    )


def rating_distribution(rows: DataFrame) -> DataFrame:
    return unpivot_ratings(rows).groupBy("club_id", "rating", "rater_name").agg(F.count(F.lit(1)).alias("n_values"))


# ---------------------------------------------------------------- club headline numbers


def headline_metrics(rows: DataFrame, raters: DataFrame) -> DataFrame:
    per_club = rows.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.avg("external_rating"), F.lit(0.0)).alias("mean_external"),
        F.coalesce(F.avg("panel_mean"), F.lit(0.0)).alias("mean_panel"),
        F.min("meeting_date").alias("first_date"),
        F.max("meeting_date").alias("last_date"),
    )
    counts = stats_by_rater(rows, raters, F.count(F.lit(1)).alias("_n")).drop("list_order")
    roster = raters.select("club_id", F.col("display_name").alias("rater_name"), "list_order")
    scored = roster.join(counts, ["club_id", "rater_name"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    best = scored.groupBy("club_id").agg(
        F.max_by("rater_name", F.struct(F.col("_n"), -F.col("list_order"), F.col("rater_name"))).alias("most_active")
    )
    return per_club.join(best, "club_id", "left").select(
        "club_id", "n_rows", "mean_external", "mean_panel", "most_active", "first_date", "last_date",
        L.duration_text(F.col("first_date"), F.col("last_date")).alias("duration_text"),
    )


def meetings_per_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy("club_id", F.year("meeting_date").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))


def meetings_per_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy(
        "club_id", F.year("meeting_date").alias("year"), F.month("meeting_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def items_per_decade(rows: DataFrame) -> DataFrame:
    d = L.decade_of(F.col("publication_year"))
    return (
        rows.filter(F.col("publication_year").isNotNull())
        .groupBy("club_id", d.alias("decade"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("club_id", "decade", L.decade_label(F.col("decade")).alias("decade_label"), "n_rows")
    )


# ---------------------------------------------------------------- per-row statistics


def item_rating_spread(rows: DataFrame, raters: DataFrame) -> DataFrame:
    r = with_values(rows.select(*ROW_KEY, "ratings"), raters)
    vals = F.col("_vals")
    return r.select(
        *ROW_KEY,
        F.size(vals).cast("bigint").alias("n_rated"),
        array_std(vals).alias("rating_std"),
        array_spread(vals).alias("rating_spread"),
    )


def _profile_columns(vals: Column) -> list[Column]:
    return [
        F.coalesce(array_mean(vals), F.lit(0.0)).alias("avg_rating"),
        F.size(vals).cast("bigint").alias("n_rated"),
        F.col("_n_registered").alias("n_raters"),
    ]


def item_profile(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Average of the registered raters' non-zero ratings (0.0 when none), how many rated, roster size."""
    r = with_values(rows.select(*ROW_KEY, "ratings"), raters, skip_zero=True)
    return r.select(*ROW_KEY, *_profile_columns(F.col("_vals")))


def voter_text_by_item(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """'name: 4.0<br>...' for the club's raters in registry order, skipping absent and zero entries."""
    r = with_roster(rows, raters)

    def value(name):
        return F.col("ratings")[name]

    shown = F.filter("_names", lambda n: value(n).isNotNull() & (value(n) != 0))
    parts = F.transform(shown, lambda n: F.concat(n, F.lit(": "), format_fixed(value(n), 1)))
    return r.select(*ROW_KEY, "meeting_date", "panel_mean", F.array_join(parts, "<br>").alias("voter_text"))


def rater_item_matrix(rows: DataFrame, raters: DataFrame) -> DataFrame:
    """Every registered rater of the club against every row, with hover label and colour."""
    r = with_roster(rows, raters)
    cells = r.select(
        *ROW_KEY, "title", "ratings",
        F.explode(F.arrays_zip(F.col("_names").alias("n"), F.col("_orders").alias("o"))).alias("_c"),
    )
    rating = F.col("ratings")[F.col("_c.n")]
    return cells.select(
        *ROW_KEY,
        F.col("_c.n").alias("rater_name"),
        F.col("_c.o").cast("int").alias("row_order"),
        rating.alias("rating"),
        L.rating_label(F.col("_c.n"), F.col("title"), rating).alias("label"),
        L.rating_color(rating).alias("color"),
    )


def scatter_data(rows: DataFrame) -> DataFrame:
    filled = rows.select(
        *ROW_KEY,
        F.coalesce("title", F.lit("Unknown")).alias("title"),
        F.coalesce("author", F.lit("Unknown")).alias("author"),
        F.coalesce("external_rating", F.lit(0.0)).alias("external_rating"),
        F.coalesce("panel_mean", F.lit(0.0)).alias("panel_mean"),
        L.long_date_text(F.col("meeting_date")).alias("date_text"),
    )
    return filled.filter(F.col("external_rating").isNotNull() & F.col("panel_mean").isNotNull())


# ---------------------------------------------------------------- rankings and lists


def with_rank_percentile(rows: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Add ``position``, ``n_rows`` and ``percentile`` of each row in its club's ranking by panel mean.

    position = 1 + number of the club's rows with panel_mean >= p + tolerance.
    The work runs on the table of distinct panel means per club (far smaller
    than the rows): each value and a probe at p + tolerance are ordered
    descending (values before probes on ties) and a running count gives, at
    each probe, how many rows reach it.  The per-club tables are attached to
    the rows by broadcast joins, so the rows are not shuffled.
    """
    values = rows.groupBy("club_id", "panel_mean").agg(F.count(F.lit(1)).alias("_cnt"))
    real = values.filter(F.col("panel_mean").isNotNull())
    vals = real.select("club_id", F.col("panel_mean").alias("_k"), F.lit(0).alias("_kind"), "_cnt",
                       F.lit(None).cast("double").alias("_p"))
    probes = real.select("club_id", (F.col("panel_mean") + F.lit(tolerance)).alias("_k"), F.lit(1).alias("_kind"),
                         F.lit(0).cast("bigint").alias("_cnt"), F.col("panel_mean").alias("_p"))
    w = Window.partitionBy("club_id").orderBy(F.col("_k").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = vals.unionByName(probes).withColumn("_above", F.sum("_cnt").over(w)).filter(F.col("_kind") == 1)
    positions = reached.select(
        "club_id", F.col("_p").alias("_v"), (F.col("_above") + 1).cast("bigint").alias("position")
    )
    # One small table per (club, value), the null value included: position and the club's row count.
    table = values.select(
        F.col("club_id").alias("_c"), F.col("panel_mean").alias("_v"),
        F.sum("_cnt").over(Window.partitionBy("club_id")).alias("n_rows"),
    )
    table = materialise(
        table.join(positions.withColumnRenamed("club_id", "_c"), ["_c", "_v"], "left")
    )
    cond = (F.col("club_id") == F.col("_c")) & F.col("panel_mean").eqNullSafe(F.col("_v"))
    ranked = rows.join(table, cond, "left").drop("_c", "_v")
    pct = F.floor(((F.col("n_rows") - F.col("position") + 1) / F.col("n_rows")) * 100).cast("int")
    return ranked.withColumn("percentile", F.when(F.col("position").isNotNull(), pct))


def item_rank_percentile(rows: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Position of each row in its club's ranking by panel mean, and its top-percent figure."""
    ranked = with_rank_percentile(rows.select(*ROW_KEY, "panel_mean"), tolerance)
    return ranked.select(*ROW_KEY, "panel_mean", "position", "n_rows", "percentile")


def item_deep_dive(rows: DataFrame, raters: DataFrame, tolerance: float = 0.001) -> DataFrame:
    r = with_values(rows.select(*ROW_KEY, "title", "panel_mean", "ratings"), raters, skip_zero=True)
    vals = F.col("_vals")
    ranked = with_rank_percentile(r, tolerance)
    return ranked.select(
        *ROW_KEY, "position", "percentile", *_profile_columns(vals), L.short_title(F.col("title")).alias("short_title")
    )


def ranking_table(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """All rows ranked per club by panel mean (nulls last) with rounded report columns."""
    slim = rows.select(*ROW_KEY, "title", "author", "proposed_by", "meeting_date", "panel_mean", "external_rating", "pages")
    ranked = rank_in_groups(slim, ["club_id"], [F.col("panel_mean").desc_nulls_last(), *key_order()], "rank", num_partitions)
    return ranked.select(
        "club_id", "rank", "meeting_no", "title", "author", "proposed_by", "meeting_date", "publication_year",
        round_half_even(F.col("panel_mean"), 2).alias("panel_rating"),
        round_half_even(F.col("external_rating"), 2).alias("external"),
        round_half_even(F.col("pages"), 0).alias("pages_rounded"),
    )


def discrepancy_list(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Rows with both ratings, ordered per club by panel minus external rating; ties by the row key."""
    both = rows.filter(F.col("panel_mean").isNotNull() & F.col("external_rating").isNotNull()).select(
        *ROW_KEY, "title", (F.col("panel_mean") - F.col("external_rating")).alias("diff")
    )
    order = [F.col("diff").asc(), *key_order()]
    return rank_in_groups(both, ["club_id"], order, "position", num_partitions)


def top_polarising(rows: DataFrame, raters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows per club with the largest sample std of registered ratings.

    The filtered row_number lets Spark keep only the top ``k`` per club in each
    task before the shuffle, so a large club sends few rows to its final task.
    """
    r = with_values(rows.select(*ROW_KEY, "title", "ratings"), raters)
    # Fewer than two values have no deviation; asking for their number is cheaper than computing it twice.
    scored = r.filter(F.size("_vals") >= 2).select(*ROW_KEY, "title", array_std(F.col("_vals")).alias("rating_std"))
    w = Window.partitionBy("club_id").orderBy(F.col("rating_std").desc(), *key_order())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "club_id", "rank", *ROW_KEY[1:], "title", "rating_std"
    )


def past_items(rows: DataFrame, as_of: str | dt.date, num_partitions: int | None = None) -> DataFrame:
    day = _as_of(as_of)
    has_past = materialise(rows.groupBy("club_id").agg(F.max(F.col("meeting_date") < day).alias("_has_past")))
    chosen = rows.join(has_past, "club_id").filter((F.col("meeting_date") < day) | ~F.col("_has_past"))
    slim = chosen.select(*ROW_KEY, "meeting_date", "title")
    order = [F.col("meeting_date").desc(), F.col("meeting_no").desc(), *key_order()[1:]]
    return rank_in_groups(slim, ["club_id"], order, "recency", num_partitions)


def next_meeting(rows: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per club the first row on or after ``as_of``, else the latest row, with banner texts."""
    day = _as_of(as_of)
    future = F.col("meeting_date") >= day
    when_key = F.when(future, F.unix_date("meeting_date")).otherwise(-F.unix_date("meeting_date"))
    key = F.struct(
        F.when(future, 0).otherwise(1), when_key, F.col("meeting_no"), F.col("title_right"), F.col("author_right"),
        F.col("publication_year"),
    )
    payload = F.struct("meeting_no", "title", "author", "meeting_date", "publication_year", "pages")
    best = rows.groupBy("club_id").agg(F.min_by(payload, key).alias("_b")).select("club_id", "_b.*")
    upcoming = F.col("meeting_date") >= day
    days = F.abs(F.datediff("meeting_date", day)).cast("int")
    date_text = L.short_date_text(F.col("meeting_date"))
    return best.select(
        "club_id", "meeting_no", "title", "author", "meeting_date",
        upcoming.alias("upcoming"),
        days.alias("days"),
        date_text.alias("date_text"),
        L.countdown_text(date_text, upcoming, days).alias("countdown_text"),
        L.integer_or_na(F.col("publication_year")).alias("year_text"),
        L.integer_or_na(F.col("pages")).alias("pages_text"),
    )


# ---------------------------------------------------------------- era, insights, trend


def with_era(rows: DataFrame, span: int = 10) -> DataFrame:
    """Add ``era_mean`` and ``above_era``: the club's mean panel rating of rows published within ``span`` years.

    Works on a per-(club, year) table of sums and counts with a range window
    over years, attached to the rows by a broadcast join.  Rows without a
    year get 0.0 and false and never count for others.
    """
    yearly = (
        rows.filter(F.col("publication_year").isNotNull())
        .groupBy("club_id", "publication_year")
        .agg(F.sum("panel_mean").alias("_s"), F.count("panel_mean").alias("_c"))
    )
    w = Window.partitionBy("club_id").orderBy("publication_year").rangeBetween(-span, span)
    eras = materialise(yearly.select(
        "club_id", "publication_year", F.sum("_s").over(w).alias("_es"), F.sum("_c").over(w).alias("_ec")
    ))
    joined = rows.join(eras, ["club_id", "publication_year"], "left")
    has = F.coalesce(F.col("_ec"), F.lit(0)) > 0
    era_mean = F.when(has, F.col("_es") / F.col("_ec")).otherwise(F.lit(0.0))
    above = F.when(has & F.col("panel_mean").isNotNull(), F.col("panel_mean") > era_mean).otherwise(F.lit(False))
    return joined.withColumn("era_mean", era_mean).withColumn("above_era", above).drop("_es", "_ec")


def era_comparison(rows: DataFrame, span: int = 10) -> DataFrame:
    return with_era(rows.select(*ROW_KEY, "panel_mean"), span).select(*ROW_KEY, "panel_mean", "era_mean", "above_era")


def item_insights(rows: DataFrame, raters: DataFrame, span: int = 10) -> DataFrame:
    r = with_values(rows.select(*ROW_KEY, "panel_mean", "external_rating", "ratings"), raters)
    vals = F.col("_vals")
    n = F.size(vals).cast("bigint")
    spread = F.coalesce(array_spread(vals), F.lit(0.0))
    return with_era(r, span).select(
        *ROW_KEY,
        L.era_label(F.col("publication_year")).alias("era_label"),
        "era_mean",
        "above_era",
        n.alias("n_rated"),
        spread.alias("rating_spread"),
        L.consensus_label(n, spread).alias("consensus"),
        L.compare_text(F.col("panel_mean"), F.col("external_rating")).alias("compare_text"),
    )


def panel_trend(rows: DataFrame) -> DataFrame:
    """Per club least-squares line of panel mean over the meeting day, with fitted values."""
    pts = rows.filter(F.col("panel_mean").isNotNull()).select(
        *ROW_KEY, "meeting_date", "panel_mean", F.unix_date("meeting_date").cast("double").alias("_x")
    )
    fit = materialise(
        pts.groupBy("club_id")
        .agg(
            F.regr_slope("panel_mean", "_x").alias("slope_per_day"),
            F.regr_intercept("panel_mean", "_x").alias("intercept"),
            F.count(F.lit(1)).alias("_n"),
            F.min("_x").alias("_lo"),
            F.max("_x").alias("_hi"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_lo") < F.col("_hi")))
        .select("club_id", "slope_per_day", "intercept")
    )
    return pts.join(fit, "club_id").select(
        *ROW_KEY, "meeting_date", "panel_mean", "slope_per_day", "intercept",
        (F.col("intercept") + F.col("slope_per_day") * F.col("_x")).alias("fitted"),
    )


def rolling_panel_mean(rows: DataFrame, window_rows: int = 7, by_club: bool = True,
                       bucket_rows: int = 1_000_000, num_partitions: int | None = None) -> DataFrame:
    """Trailing mean of panel_mean over the row and the previous ``window_rows - 1`` rows in date order."""
    slim = rows.select(*ROW_KEY, "meeting_date", "panel_mean")
    if by_club:
        groups, order = ["club_id"], [F.col("meeting_date").asc_nulls_first(), *key_order()]
    else:
        groups = []
        order = [F.col("meeting_date").asc_nulls_first(), F.col("club_id").asc_nulls_first(), *key_order()]
    out = trailing_mean(slim, "panel_mean", groups, order, window_rows - 1, "rolling_mean", bucket_rows, num_partitions)
    return out.select(*ROW_KEY, "meeting_date", "rolling_mean")


# ---------------------------------------------------------------- proposers


def active_proposers(processed: DataFrame, raters: DataFrame, min_count: int = 2) -> DataFrame:
    """Proposers with more than ``min_count`` proposals, or who are raters with an export file."""
    counts = processed.filter(F.col("proposed_by").isNotNull()).groupBy("club_id", "proposed_by").agg(
        F.count("title").alias("n_proposed")
    )
    allowed = (
        raters.filter(F.col("export_file").isNotNull())
        .select("club_id", F.col("display_name").alias("proposed_by"), F.lit(True).alias("_allowed"))
        .dropDuplicates(["club_id", "proposed_by"])
    )
    return (
        counts.join(allowed, ["club_id", "proposed_by"], "left")
        .filter((F.col("n_proposed") > min_count) | F.col("_allowed").isNotNull())
        .select("club_id", "proposed_by", "n_proposed")
        .orderBy("club_id", F.col("n_proposed").desc(), "proposed_by")
    )


def proposer_count_lines(active: DataFrame) -> DataFrame:
    return active.select("club_id", "proposed_by", L.dotted_line(F.col("proposed_by"), F.col("n_proposed")).alias("line"))


def _active_names(raters: DataFrame) -> DataFrame:
    return (
        raters.filter(F.col("active"))
        .select("club_id", F.col("display_name").alias("proposed_by"), F.lit(True).alias("_active"))
        .dropDuplicates(["club_id", "proposed_by"])
    )


def proposer_stats(rows: DataFrame, raters: DataFrame, min_rated: int = 3) -> DataFrame:
    """Mean panel rating and rated count per proposer (null proposer is one group)."""
    groups = rows.groupBy("club_id", "proposed_by").agg(
        F.avg("panel_mean").alias("mean_panel"), F.count("panel_mean").alias("n_rated")
    )
    act = _active_names(raters)
    joined = groups.join(act, (groups["club_id"] == act["club_id"]) & (groups["proposed_by"] == act["proposed_by"]), "left")
    return joined.filter((F.col("n_rated") >= min_rated) | act["_active"].isNotNull()).select(
        groups["club_id"], groups["proposed_by"], "mean_panel", "n_rated"
    )


def _kept_values(rows: DataFrame, raters: DataFrame, min_rated: int) -> DataFrame:
    kept = materialise(proposer_stats(rows, raters, min_rated).select("club_id", F.col("proposed_by").alias("_pb")))
    vals = rows.filter(F.col("panel_mean").isNotNull()).select("club_id", "proposed_by", "panel_mean")
    kept = kept.withColumnRenamed("club_id", "_cl")
    cond = (F.col("club_id") == F.col("_cl")) & F.col("proposed_by").eqNullSafe(F.col("_pb"))
    return vals.join(kept, cond, "left_semi")


def proposer_box_stats(rows: DataFrame, raters: DataFrame, min_rated: int = 3) -> DataFrame:
    """Exact quartiles (linear interpolation at (n-1)p), min, max, mean per kept proposer."""
    vals = _kept_values(rows, raters, min_rated)
    q = F.percentile("panel_mean", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return vals.groupBy("club_id", "proposed_by").agg(
        F.count(F.lit(1)).alias("n"), F.min("panel_mean").alias("min_value"), q.alias("_q"),
        F.max("panel_mean").alias("max_value"), F.avg("panel_mean").alias("mean_value"),
    ).select(
        "club_id", "proposed_by", "n", "min_value",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max_value", "mean_value",
    )


def approx_proposer_quantiles(rows: DataFrame, raters: DataFrame, min_rated: int = 3,
                              accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch (rank error at most n/accuracy), exact n."""
    vals = _kept_values(rows, raters, min_rated)
    q = F.percentile_approx("panel_mean", [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy("club_id", "proposed_by").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "club_id", "proposed_by", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


# ---------------------------------------------------------------- correlation


def pair_correlation(rows: DataFrame, raters: DataFrame, min_ratings: int = 5) -> corr_ops.PairCorrelation:
    return corr_ops.rater_pair_correlation(rows, raters, ROW_KEY, min_ratings, carry=["title", "author"])


def rater_pair_correlation(rows: DataFrame, raters: DataFrame, min_ratings: int = 5) -> DataFrame:
    return pair_correlation(rows, raters, min_ratings).pairs


def correlation_matrix(rows: DataFrame, raters: DataFrame, min_ratings: int = 5) -> DataFrame:
    return corr_ops.correlation_matrix(pair_correlation(rows, raters, min_ratings))


SHARED_ITEM_COLUMNS = ["club_id", "rater_1", "rater_2", "meeting_no", "title_right", "author_right",
                       "publication_year", "title", "author", "rating_1", "rating_2"]


def shared_items_per_pair(rows: DataFrame, raters: DataFrame, min_ratings: int = 5) -> DataFrame:
    return corr_ops.shared_items(pair_correlation(rows, raters, min_ratings), SHARED_ITEM_COLUMNS)

"""Label, text and colour expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.numeric import format_fixed

# Era labels by publication year: upper bounds (exclusive) and names, oldest first;
# the last label also covers unknown years.
ERA_BOUNDS = [
    (1960, "Golden Age (pre-1960)"),
    (1980, "New Wave (1960s-70s)"),
    (2000, "Cyberpunk Era (1980s-90s)"),
]
ERA_LAST = "Modern (2000+)"

# Consensus labels by rating spread (max - min): upper bounds (exclusive), then the rest.
CONSENSUS_BOUNDS = [(1.0, "High consensus"), (2.0, "Good agreement")]
CONSENSUS_LAST = "Mixed opinions"
CONSENSUS_NONE = "No ratings"


def era_label(year: Column) -> Column:
    expr = None
    for bound, name in ERA_BOUNDS:
        expr = (F.when(year < bound, F.lit(name)) if expr is None else expr.when(year < bound, F.lit(name)))
    return expr.otherwise(F.lit(ERA_LAST))


def consensus_label(n_rated: Column, spread: Column) -> Column:
    expr = F.when(n_rated == 0, F.lit(CONSENSUS_NONE))
    for bound, name in CONSENSUS_BOUNDS:
        expr = expr.when(spread < bound, F.lit(name))
    return expr.otherwise(F.lit(CONSENSUS_LAST))


def compare_text(panel: Column, external: Column) -> Column:
    """'higher by X' / 'lower by X' / 'match' for the panel-minus-external difference."""
    diff = panel - external
    amount = format_fixed(F.abs(diff), 2)
    return (
        F.when(panel.isNull() | external.isNull(), F.lit(None).cast("string"))
        .when(diff > 0, F.concat(F.lit("higher by "), amount))
        .when(diff < 0, F.concat(F.lit("lower by "), amount))
        .otherwise(F.lit("match"))
    )


def rating_color(rating: Column) -> Column:
    """'rgba(red, green, 0, 0.3)' from red (1) to green (5); null for null."""
    n = F.least(F.greatest((rating - 1) / 4, F.lit(0.0)), F.lit(1.0))
    red = F.floor(F.lit(255.0) * (1 - n)).cast("bigint")
    green = F.floor(F.lit(255.0) * n).cast("bigint")
    return F.when(
        rating.isNotNull(),
        F.concat(F.lit("rgba("), red.cast("string"), F.lit(", "), green.cast("string"), F.lit(", 0, 0.3)")),
    )


def rating_label(name: Column, title: Column, rating: Column) -> Column:
    """Heat-map hover label for one rater and one discussed row."""
    value = F.when(rating.isNull(), F.lit("No rating")).otherwise(F.concat(F.lit("Rating: "), format_fixed(rating, 1)))
    return F.concat(
        F.lit("<b>"), name, F.lit("</b><br>Book: "), F.coalesce(title, F.lit("")), F.lit("<br>"), value
    )


def integer_or_na(value: Column) -> Column:
    """Value truncated to integer text when positive, else 'N/A'."""
    return F.when(value > 0, F.floor(value).cast("bigint").cast("string")).otherwise(F.lit("N/A"))


def countdown_text(date_text: Column, upcoming: Column, days: Column) -> Column:
    suffix = (
        F.when(~upcoming, F.concat(F.lit(" ("), days.cast("string"), F.lit(" days ago)")))
        .when(days == 0, F.lit(" (TODAY)"))
        .when(days == 1, F.lit(" (TOMORROW)"))
        .otherwise(F.concat(F.lit(" ("), days.cast("string"), F.lit(" days left)")))
    )
    return F.concat(date_text, suffix)


def duration_text(first: Column, last: Column) -> Column:
    """'{y}y {m}m' (or '{m}m') for the days between two dates: y = d div 365, m = (d mod 365) div 30."""
    d = F.datediff(last, first)
    y = F.floor(d / 365).cast("bigint")
    m = F.floor(F.pmod(d, F.lit(365)) / 30).cast("bigint")
    return F.when(
        d.isNotNull(),
        F.when(y > 0, F.concat(y.cast("string"), F.lit("y "), m.cast("string"), F.lit("m"))).otherwise(
            F.concat(m.cast("string"), F.lit("m"))
        ),
    )


def decade_of(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("bigint")


def decade_label(decade: Column) -> Column:
    return F.concat(decade.cast("string"), F.lit("s"))


def short_title(title: Column, width: int = 20) -> Column:
    return F.when(title.isNotNull(), F.concat(F.substring(title, 1, width), F.lit("...")))


def dotted_line(name: Column, count: Column, width: int = 15) -> Column:
    """'- ' + name padded with dots to ``width`` (longer names kept whole) + ' N books'."""
    padded = F.rpad(name, F.greatest(F.lit(width), F.length(name)), ".")
    return F.concat(F.lit("- "), padded, F.lit(" "), count.cast("bigint").cast("string"), F.lit(" books"))


def long_date_text(d: Column) -> Column:
    """'March 07, 2015' (English month names)."""
    return F.date_format(d, "MMMM dd, yyyy")


def short_date_text(d: Column) -> Column:
    """'Mar 07' (English month abbreviations)."""
    return F.date_format(d, "MMM dd")


def clamp01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))

"""Text and number parsing expressions.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of Unicode white space: Java's Unicode \s plus the ASCII
# information separators U+001C..U+001F, which Python also treats as space.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
# Runs of white space that aren't one plain space already, so that clean text is left as it is.
_WS_RUN = f"(?U){WS_CLASS}(?:{WS_CLASS}+|(?<! ))"

# The Unicode white space characters, for trimming without a regular expression:
# tab, line feed, vertical tab, form feed, carriage return, U+001C..U+001F,
# space, U+0085, no-break space, U+1680, U+2000..U+200A, line and paragraph
# separators, U+202F, U+205F and U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept.

    Trimming by a set of characters walks through the whole text, so only text that starts or ends with one of them is trimmed.
    """
    c = _c(col)
    padded = F.substring(c, 1, 1).isin(*WS_CHARS) | F.substring(c, -1, 1).isin(*WS_CHARS)
    return F.when(padded, F.btrim(c, F.lit(WS_CHARS))).otherwise(c)


def collapse_space(col: Column | str) -> Column:
    """Turn every run of Unicode white space into one space, then trim."""
    return F.btrim(F.regexp_replace(_c(col), _WS_RUN, " "))


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes null."""
    c = _c(col)
    return F.when(c != "", c)


def match_key(col: Column | str) -> Column:
    """Case-insensitive join key: Unicode lower case of the text."""
    return F.lower(_c(col))


def parse_decimal(col: Column | str) -> Column:
    """Text read as a decimal number (surrounding space ignored); null when it is not one."""
    t = trim_space(_c(col))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_bad_decimal(col: Column | str) -> Column:
    """True for non-null text that is not a decimal number."""
    c = _c(col)
    return c.isNotNull() & parse_decimal(c).isNull()


def whole_of(d: Column) -> Column:
    """A parsed number as bigint when it is whole, else null."""
    return F.when((d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18)), d.cast("bigint"))


def parse_whole(col: Column | str) -> Column:
    """Text read as a whole number ('2006.0' gives 2006); null when unparseable or fractional."""
    return whole_of(parse_decimal(col))


def is_bad_whole(col: Column | str) -> Column:
    """True for non-null text that is not a whole number."""
    c = _c(col)
    return c.isNotNull() & parse_whole(c).isNull()


def positive_or_null(col: Column | str) -> Column:
    """The unrated sentinel: zero or negative becomes null."""
    c = _c(col)
    return F.when(c > 0, c)


def parse_mdy_date(col: Column | str, strict: bool = True) -> Column:
    """Parse 'M/d/yyyy' text (zero padding optional) as a date.

    Blank text gives null.  With ``strict`` a non-blank text that is not a
    date raises an error at run time, whatever the session's ANSI setting.
    """
    c = trim_space(_c(col))
    parsed = F.try_to_date(c, "M/d/yyyy")
    good = c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    value = F.when(good, parsed)
    if not strict:
        return F.when(c != "", value)
    bad = (c != "") & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not an M/d/yyyy date: "), c)).cast("date")).otherwise(
        F.when(c != "", value)
    )

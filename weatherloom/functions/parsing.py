"""Parsing of observation text delivered as strings.

Readings arrive as text in which ``NA`` marks a missing value and junk (``--``, ``n/a``, ``12,4``,
``NaN``...) appears.  Every parser here is total: anything that is not a plain decimal number, a
real calendar day or an exact ``Yes``/``No`` becomes null instead of raising, so the same
expressions work with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, then optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A day, optionally followed by a space and a time of day.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# The 16 points of the compass, in upper case.
COMPASS_POINTS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")

# White space removed around readings: the characters of the regular-expression class \s.
WHITE_SPACE = " \t\n\r\f\u000b"
# Exact precision used where readings are combined arithmetically (means, sums of decimals).
READING_DECIMAL = "decimal(30,12)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``btrim`` with a character set is a plain scan, several times cheaper than a regex replace.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def number_text(c) -> Column:
    """The trimmed text when it is a plain decimal number, else null."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def parse_number(c) -> Column:
    """A reading as DOUBLE; NA, empty, null, NaN and any other junk give null."""
    return number_text(c).cast("double")


def parse_decimal(c) -> Column:
    """A reading as an exact decimal, for arithmetic that must not suffer binary rounding."""
    return number_text(c).try_cast(READING_DECIMAL)


def parse_day(c) -> Column:
    """Calendar day of a ``YYYY-MM-DD`` text, optionally followed by `` HH:MM:SS``.

    Texts naming no real day ('2016-02-30', '2015-13-01'), other layouts ('31/12/2016') and
    ``NA`` give null.
    """
    t = strip_space(c)
    return F.when(t.rlike(DAY_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_yes_no(c) -> Column:
    """'Yes' or 'No' after trimming (case counts), else null."""
    t = strip_space(c)
    return F.when(t.isin("Yes", "No"), t)


def parse_compass(c) -> Column:
    """One of the 16 upper-case compass points after trimming, else null."""
    t = strip_space(c)
    return F.when(t.isin(*COMPASS_POINTS), t)


def truncate_toward_zero(c) -> Column:
    """Integer part of a DOUBLE (50.9 -> 50, -3.7 -> -3), null stays null."""
    x = _col(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def year_window_prefilter(date_text, first_year: int, last_year: int) -> Column:
    """A filter on the raw Date text that keeps every row whose parsed day can fall in the years.

    It is a range test that Parquet can use to skip row groups, plus a term that keeps texts
    starting with white space (which sort before '!').  The exact test on the parsed day must
    still follow.
    """
    d = _col(date_text)
    in_range = (d >= F.lit(f"{first_year:04d}")) & (d < F.lit(f"{last_year + 1:04d}"))
    return in_range | (d < F.lit("!"))

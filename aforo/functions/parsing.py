"""Column functions that type the text fields of landed environmental feeds.

Every function takes a column name or ``Column`` and returns a ``Column``
built only from Spark's native expressions, so parsing runs inside
whole-stage code generation and never leaves the JVM. Functions that can
meet bad input return null for it instead of raising, which keeps them safe
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point fraction and
# exponent, surrounded by optional white space. NaN, infinity, hexadecimal,
# Java suffixes such as "1d" and decimal commas are rejected.
DECIMAL_TEXT = r"^\s*([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*$"

# The feed timestamp layout yyyy-MM-dd'T'HH:mm:ss.SSS; fixed width.
FEED_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"

# A calendar day written yyyy-MM-dd or yyyy/MM/dd, optionally followed by a
# midnight time; the two separators must agree.
DAY_TEXT = r"^(\d{4})([-/])(\d{2})\2(\d{2})(?: 00:00:00)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: str | Column) -> Column:
    """The number written in ``c`` when it is plain decimal text, else null.

    One anchored regular-expression test guards Spark's own cast, which
    trims white space but would also accept NaN, infinity and suffixes."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing, the way the source spreadsheets mean it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def feed_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss.SSS`` into ``TIMESTAMP_NTZ``.

    Only a real calendar date and time parses: month 13, 30 February, hour 24
    and second 60 give null, as do other layouts. The time zone of the session
    plays no part.
    """
    c = col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    seconds = F.substring(c, 18, 6).cast("decimal(8,6)")
    return F.when(
        c.rlike(FEED_TIMESTAMP_SHAPE) & (seconds < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds),
    )


def feed_day(c: str | Column) -> Column:
    """Parse a day written ``yyyy-MM-dd`` or ``yyyy/MM/dd`` (optionally with
    `` 00:00:00``) into a date; anything else, or an impossible date, is null."""
    c = col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_TEXT, i).cast("int")

    stamp = F.try_make_timestamp_ntz(part(1), part(3), part(4), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(DAY_TEXT), stamp.cast("date"))


def year_month_value(c: str | Column) -> Column:
    """The numeric value of a ``YYYYMM`` key written as decimal text."""
    return decimal_text(c)


def valid_year_month(c: str | Column) -> Column:
    """True when the key is decimal text whose value ``v`` has ``v mod 100``
    (never negative) in 1..12; false for anything else, null included.
    The year is not checked."""
    v = year_month_value(c)
    return F.coalesce(F.pmod(v, F.lit(100.0)).between(1, 12), F.lit(False))


def year_month_key(c: str | Column) -> Column:
    """Integer part of a valid ``YYYYMM`` key as ``BIGINT``; null when invalid."""
    return F.when(valid_year_month(c), year_month_value(c).try_cast("bigint"))


def key_to_month(key: str | Column) -> Column:
    """First day of the month named by an integer ``YYYYMM`` key; null when the
    year falls outside 1..9999 or the month outside 1..12."""
    key = col(key)
    year = (key / 100).cast("bigint")
    month = key - year * 100
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def year_month_to_date(c: str | Column) -> Column:
    """First day of the month of a raw ``YYYYMM`` key; null where it is invalid."""
    return key_to_month(year_month_key(c))


def clean_numeric_text(c: str | Column) -> Column:
    """Read laboratory result text as a number.

    Every ``<`` and ``>`` is removed, so a detection limit is kept as its
    value; every comma is read as a decimal point; surrounding white space
    is allowed. ``1,234`` reads 1.234 and ``1.234,5`` is null.
    """
    return decimal_text(F.translate(col(c), ",<>", "."))


def month_start(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def month_end(c: str | Column) -> Column:
    """Last day of the month of a timestamp or date."""
    return F.last_day(col(c).cast("date"))


def month_end_of(year: str | Column, month: str | Column) -> Column:
    """Last day of calendar month ``month`` of ``year``; null for a month
    outside 1..12 or a year outside 1..9999."""
    year, month = col(year), col(month)
    ok = month.between(1, 12) & year.between(1, 9999)
    return F.when(ok, F.last_day(F.make_date(year, month, F.lit(1))))


def month_index(c: str | Column) -> Column:
    """Months since year 0 of a date: consecutive months differ by one."""
    c = col(c)
    return F.year(c) * 12 + F.month(c) - 1

"""Reference-month text to dates, and UTC calendar helpers for timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_month(c) -> Column:
    """Null or empty text: a missing month, which is allowed and parses to null."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_month_text(c) -> Column:
    """True for text of the form YYYY-M or YYYY-MM (month 1 to 12); null for null."""
    return F.when(_col(c).isNotNull(), parse_month(c).isNotNull())


def is_valid_month(c) -> Column:
    """True when the text is a month, empty or null; false for any other text."""
    return F.coalesce(is_blank_month(c) | is_month_text(c), F.lit(False))


def parse_month(c) -> Column:
    """First day of the month written as YYYY-M(M); null for anything else.

    A cast reads such text much faster than a pattern does. It would also take other lengths of year, days
    and blanks around the text; these lack the hyphen after four characters, or a digit at the end.
    """
    c = _col(c)
    has_form = F.length(c).between(6, 7) & (F.substring(c, 5, 1) == "-") & F.substring(c, -1, 1).between("0", "9")
    return F.when(has_form, c.try_cast("date"))


def utc_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp, independent of the session zone."""
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """Calendar date in UTC of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_index(d) -> Column:
    """Months since year 0 of a date, for calendar-month arithmetic by subtraction."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1

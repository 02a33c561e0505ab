"""Parsing of US-style date and time text, independent of the session time zone.

Timestamps in the raw exports are text like ``03/04/2015 01:00:00 PM`` and mean
UTC.  Rather than relying on a lenient parser, the text must match the pattern
exactly (two-digit fields, upper-case AM/PM); it is then parsed with an explicit
UTC offset, so impossible dates such as 02/31 become NULL and the result does not
depend on ``spark.sql.session.timeZone``.  Calendar fields (year, day) are taken
from the text itself for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areametrics.functions.columns import as_col

# Exact patterns; \z is the very end of the text (a plain $ would also accept a
# trailing line break).
US_TIMESTAMP = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)\z"
US_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"


def _substring_int(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def parse_us_timestamp(c: Column | str) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` text as a UTC timestamp; anything else is NULL.

    The text must match the pattern exactly; it is then parsed with an explicit
    ``+0000`` offset appended, so the instant never depends on the session zone.
    Impossible dates (02/31) and hours outside 01-12 give NULL.
    """
    c = as_col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("MM/dd/yyyy hh:mm:ss a Z"))
    return F.when(c.rlike(US_TIMESTAMP), parsed)


def us_timestamp_year(c: Column | str) -> Column:
    """Calendar year (UTC) of a ``MM/dd/yyyy hh:mm:ss AM|PM`` text; NULL when it does not parse."""
    c = as_col(c)
    return F.when(parse_us_timestamp(c).isNotNull(), _substring_int(c, 7, 4))


def us_timestamp_date(c: Column | str) -> Column:
    """UTC calendar date of a ``MM/dd/yyyy hh:mm:ss AM|PM`` text; NULL when it does not parse."""
    c = as_col(c)
    return F.when(parse_us_timestamp(c).isNotNull(),
                  F.make_date(_substring_int(c, 7, 4), _substring_int(c, 1, 2), _substring_int(c, 4, 2)))


def parse_us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text (two-digit month and day) as a date; anything else is NULL."""
    c = as_col(c)
    return F.when(c.rlike(US_DATE), F.try_to_date(c, "MM/dd/yyyy"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Absolute difference of two timestamps in fractional days; NULL if either is NULL."""
    return F.abs(F.unix_seconds(as_col(end)) - F.unix_seconds(as_col(start))) / F.lit(86400.0)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``."""
    seconds = F.unix_seconds(as_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))

"""Date expressions: fixed literals, feed formats and free-text dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run time of the feed and the as-of reports.
DEFAULT_AS_OF = dt.datetime(2021, 6, 15, 15, 4, 0)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal; it folds to a constant and is pushed to the scan."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ymd(c: Column | str) -> Column:
    """An eight-digit ``yyyyMMdd`` date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyyMMdd")


def twelve_hour_hhmm(value: dt.datetime) -> str:
    """Hour on a 12-hour clock and minutes, no AM/PM: 15:04 gives ``0304``."""
    hour = value.hour % 12 or 12
    return f"{hour:02d}{value.minute:02d}"


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


# Accepted spellings of a free-text date, month first; two-digit years pivot at 50.
_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})\z"
_US_LONG = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_US_SHORT = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
TWO_DIGIT_YEAR_PIVOT = 50


def parse_free_date(c: Column | str) -> Column:
    """Parse free text as a date, or NULL when it is not an existing date.

    Spaces at both ends are ignored.  Accepted: ``yyyy-M-d``, ``yyyyMMdd``,
    ``M/d/yyyy`` and ``M/d/yy``; years 00-49 of the last form are 2000-2049
    and 50-99 are 1950-1999.  A day that does not exist gives NULL.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).cast("int")

    short_year = part(_US_SHORT, 3)
    year = (F.when(s.rlike(_ISO), part(_ISO, 1))
            .when(s.rlike(_COMPACT), part(_COMPACT, 1))
            .when(s.rlike(_US_LONG), part(_US_LONG, 3))
            .when(s.rlike(_US_SHORT),
                  F.when(short_year < TWO_DIGIT_YEAR_PIVOT, short_year + 2000)
                  .otherwise(short_year + 1900)))
    month = (F.when(s.rlike(_ISO), part(_ISO, 2))
             .when(s.rlike(_COMPACT), part(_COMPACT, 2))
             .when(s.rlike(_US_LONG), part(_US_LONG, 1))
             .when(s.rlike(_US_SHORT), part(_US_SHORT, 1)))
    day = (F.when(s.rlike(_ISO), part(_ISO, 3))
           .when(s.rlike(_COMPACT), part(_COMPACT, 3))
           .when(s.rlike(_US_LONG), part(_US_LONG, 2))
           .when(s.rlike(_US_SHORT), part(_US_SHORT, 2)))
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def service_date_text(c: Column | str, on_error: str = "null") -> Column:
    """The feed's value for a free-text date.

    ``19000101`` for empty or all-space text (a blank date reads as the base
    date), the empty string for NULL, ``yyyyMMdd`` for a date.  Text that is
    not a date gives NULL, or stops the query with ``on_error="raise"``.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = ymd(parse_free_date(c))
    if on_error == "raise":
        parsed = F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a date: "), c)).cast("string"))
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return (F.when(c.isNull(), F.lit(""))
            .when(F.trim(c) == "", F.lit("19000101"))
            .otherwise(parsed))

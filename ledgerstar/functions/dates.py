"""Date parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text as the accounting API sends it: one or two digits for day and
# month, four for the year; a printed time adds ", H:mm".
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DAY_FIRST_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}, [0-9]{1,2}:[0-9]{2}$"


def parse_day_first(text: Column) -> Column:
    """d/M/yyyy text to a date; other text, impossible dates and NULL give NULL."""
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, "d/M/yyyy"))


def parse_day_first_time(text: Column) -> Column:
    """d/M/yyyy, H:mm text to a wall-clock timestamp; bad text gives NULL."""
    return F.when(
        text.rlike(_DAY_FIRST_TIME),
        F.try_to_timestamp(text, F.lit("d/M/yyyy, H:mm")).cast("timestamp_ntz"),
    )


def day_of_week(d: Column) -> Column:
    """Weekday with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def iso_year_week(d: Column) -> Column:
    """ISO year * 100 + ISO week, e.g. 2024-12-30 gives 202501."""
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock (time-zone free) timestamp literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_ts_lit(value: dt.datetime) -> Column:
    """An instant (timestamp with time zone) given as a UTC wall-clock time."""
    return F.lit(value.replace(tzinfo=dt.timezone.utc))


def in_window(d: Column, start: dt.date, end: dt.date) -> Column:
    """start <= d <= end, both ends included; a NULL date is outside (false)."""
    return F.coalesce(d.between(date_lit(start), date_lit(end)), F.lit(False))

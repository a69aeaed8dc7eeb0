"""Calendar attributes of a date column.

Labels follow the stored calendar format: the week label pairs the calendar
year with the ISO week number, so 2012-12-31 is '2012-1' and 2016-01-01 is
'2016-53'; the day name is the short English name ('Fri').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Day key as text, '20120601'."""
    return F.date_format(_c(d), "yyyyMMdd")


def week_label(d: Column | str) -> Column:
    """Calendar year and unpadded ISO week, '2012-22'."""
    d = _c(d)
    return F.concat_ws("-", F.year(d).cast("string"), F.weekofyear(d).cast("string"))


def quarter_label(d: Column | str) -> Column:
    """Year and quarter, '2012-2'."""
    d = _c(d)
    return F.concat_ws("-", F.year(d).cast("string"), F.quarter(d).cast("string"))


def month_label(d: Column | str) -> Column:
    """Year and zero-padded month, '2012-06'."""
    return F.date_format(_c(d), "yyyy-MM")


def day_name(d: Column | str) -> Column:
    """Short English day name, 'Fri'."""
    return F.date_format(_c(d), "E")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_c(d)).isin(1, 7)


def event_date(ts: Column | str) -> Column:
    """The day of a timestamp."""
    return F.to_date(_c(ts))


def ts_ntz(value) -> Column:
    """A timestamp-without-time-zone literal. Built from text, so it never
    moves with the session or Python time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_or_first(ts: Column | str) -> Column:
    """The day of a stamp, never null: a null stamp (which sorts first) maps to
    the first day, 0001-01-01. Used to cut ordered groups into day chunks."""
    return F.coalesce(F.to_date(_c(ts)), F.lit("0001-01-01").cast("date"))

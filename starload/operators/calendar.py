"""The date dimension and lookups into it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import CALENDAR_END, CALENDAR_START
from starload.functions.dates import date_key, day_name, event_date, is_weekend, quarter_label, week_label


def date_spine(spark: SparkSession, start: datetime.date, end: datetime.date) -> DataFrame:
    """Every day from ``start`` to ``end``, both included, generated in
    parallel from ``spark.range`` rather than on the driver."""
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar columns for a frame with a ``date`` column."""
    d = F.col("date")
    return days.select(
        d.alias("date"),
        date_key(d).alias("dimkey"),
        week_label(d).alias("week"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        quarter_label(d).alias("quarter"),
        day_name(d).alias("dayofweek"),
        is_weekend(d).alias("isweekend"),
    )


def date_dimension(
    spark: SparkSession, start: datetime.date = CALENDAR_START, end: datetime.date = CALENDAR_END
) -> DataFrame:
    """One row per day: date, dimkey 'yyyyMMdd', week, month, year, quarter,
    short day name and weekend flag."""
    return calendar_attributes(date_spine(spark, start, end))


def date_lookup(df: DataFrame, calendar: DataFrame, ts: str, out: str = "datekey") -> DataFrame:
    """Left-join the calendar day of ``df[ts]``; ``out`` gets its dimkey.

    The calendar has one row per day of a fixed span, so its size is bounded
    and it is broadcast.
    """
    days = calendar.select(F.col("date").alias("_cal_date"), F.col("dimkey").alias(out))
    return df.join(F.broadcast(days), event_date(ts) == F.col("_cal_date"), "left").drop("_cal_date")

"""The calendar and column functions."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starload.functions import lsn_hex, nfc_trim_lower
from starload.functions.money import line_amount
from starload.operators.calendar import date_dimension


def test_calendar_span_and_weekends(spark):
    cal = date_dimension(spark)
    assert cal.count() == 6787
    assert cal.where("isweekend").count() == 1940
    assert cal.select(F.countDistinct("dimkey")).first()[0] == 6787


def test_calendar_labels(spark):
    cal = date_dimension(spark)
    want = {
        datetime.date(2012, 6, 1): ("20120601", "2012-22", "2012-2", "Fri", False),
        datetime.date(2012, 12, 31): ("20121231", "2012-1", "2012-4", "Mon", False),
        datetime.date(2016, 1, 1): ("20160101", "2016-53", "2016-1", "Fri", False),
        datetime.date(2020, 2, 29): ("20200229", "2020-9", "2020-1", "Sat", True),
        datetime.date(2030, 12, 30): ("20301230", "2030-1", "2030-4", "Mon", False),
    }
    rows = cal.where(F.col("date").isin(list(want))).collect()
    got = {r.date: (r.dimkey, r.week, r.quarter, r.dayofweek, r.isweekend) for r in rows}
    assert got == want


def test_lsn_hex_and_amount(spark):
    import decimal

    df = spark.createDataFrame(
        [(bytearray(b"\x00\x68\x31\x3c\x1c\x9c\x7c\xe1\x00\x00"), 3, decimal.Decimal("2.50"))],
        "lsn binary, q int, p decimal(12,2)",
    )
    row = df.select(lsn_hex("lsn").alias("h"), line_amount("q", "p").alias("a")).first()
    assert row.h == "0x0068313c1c9c7ce10000"
    assert row.a == decimal.Decimal("7.50")
    assert dict(df.select(line_amount("q", "p").alias("a")).dtypes)["a"] == "decimal(23,2)"


def test_text_normalisation(spark):
    # Made-up spellings: composed and decomposed accents, case and outer spaces.
    df = spark.createDataFrame([("  ÉIRE ",), ("Éire",), ("U.S.A.",), ("usa",), (None,)], "c string")
    got = [r.n for r in df.select(nfc_trim_lower("c").alias("n")).collect()]
    assert got == ["éire", "éire", "u.s.a.", "usa", None]

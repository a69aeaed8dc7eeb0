"""The calendar keeps its fixed span whatever the orders' stamps are."""

import os

from starload.operators.calendar import date_dimension
from starload.plans.steps import dim_date


def test_calendar_ignores_stamps_outside_its_span(spark, sf0001):
    days = dim_date(spark, sf0001)
    assert days.drop("order_changes").exceptAll(date_dimension(spark)).count() == 0
    assert days.count() == 6787


def test_old_stamps_add_no_days(spark, sf0001, tmp_path):
    orders = spark.read.parquet(os.path.join(sf0001, "cdc_order.parquet"))
    old = orders.selectExpr("* except (last_modified)", "timestamp_ntz'1900-01-01 00:00:00' as last_modified")
    old.write.parquet(str(tmp_path / "cdc_order.parquet"))
    assert dim_date(spark, str(tmp_path)).count() == 6787

"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starload.plans import reports
from starload.plans.sales import Star


def test_distinct_customers_within_bound(spark, sf001):
    approx = {r.month: (r.orders, r.approx_customers) for r in reports.approx_distinct_customers_by_month(spark, sf001).collect()}
    star = Star.from_folder(spark, sf001)
    orders = star.staged_batch("order", 1).where(F.col("operation") == 2)
    exact = orders.groupBy(F.date_format("last_modified", "yyyy-MM").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c")
    )
    for r in exact.collect():
        n, est = approx[r.m]
        assert n == r.n
        assert abs(est - r.c) <= max(2, 0.05 * r.c)


def test_amount_quantiles_within_rank_error(spark, sf0001):
    got = reports.approx_amount_quantiles(spark, sf0001).collect()
    star = Star.from_folder(spark, sf0001)
    cal = star.calendar().select(F.col("dimkey").alias("datekey"), "year")
    fact = star.fact().where(F.col("order_item_id").isNotNull() & F.col("datekey").isNotNull()).join(cal, "datekey")
    amounts = {}
    for r in fact.select("year", "amount").collect():
        amounts.setdefault(r.year, []).append(r.amount)
    for row in got:
        values = amounts[row.year]
        assert row.lines == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = math.ceil(q * len(values))
            err = 0.01 * len(values)
            assert sum(1 for x in values if x < v) <= rank + err - 1
            assert sum(1 for x in values if x <= v) >= rank - err


def test_top_products_support(spark, sf001):
    got = {r.product_id: r.est_lines for r in reports.approx_top_products(spark, sf001).collect()}
    star = Star.from_folder(spark, sf001)
    lines = star.staged_batch("order_item", 1).where(F.col("operation") == 2)
    n = lines.count()
    exact = {r.product_id: r.c for r in lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.005 * n

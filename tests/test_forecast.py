"""The demand forecast against plain Python, and its error on held-out months."""

from __future__ import annotations

import datetime
from collections import defaultdict

from starload.plans import reports
from starload.plans.sales import Star


def month(n):
    return datetime.date(n // 12, n % 12 + 1, 1)


def test_forecasts_and_their_error(spark, sf0001):
    lines = Star.from_folder(spark, sf0001).lines().select("last_modified", "order_item_id", "product_id", "quantity").collect()
    number = [r.last_modified.year * 12 + r.last_modified.month - 1 for r in lines]
    latest, sold = max(number), defaultdict(lambda: defaultdict(int))
    for m, r in zip(number, lines):
        if r.order_item_id is not None:
            sold[r.product_id][m] += r.quantity
    want, naive = {}, 0
    for product, by_month in sold.items():
        for start, held_out in ((latest - 2, True), (latest + 1, False)):
            known = [m for m in by_month if m < start]
            if known:
                span = range(max(start - 12, min(known)), start)
                mean = sum(by_month.get(m, 0) for m in span) / len(span)
                for m in range(start, start + 3):
                    demand = by_month.get(m, 0) if held_out else None
                    want[product, month(m)] = (held_out, demand, round(mean, 9))
                    naive += abs(by_month.get(start - 1, 0) - demand) if held_out else 0
    got = reports.demand_forecast(spark, sf0001).collect()
    assert {(r.product_id, r.month): (r.held_out, r.demand, round(r.forecast, 9)) for r in got} == want and len(got) == len(want)
    assert sum(abs(r.forecast - r.demand) for r in got if r.held_out) <= naive

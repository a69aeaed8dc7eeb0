"""The lookup that merges rows and versions in time order equals the join."""

from __future__ import annotations

import random

import pytest

from builders import ts
from starload.operators.lookup import point_in_time, point_in_time_merge
from starload.plans.sales import supplied_products

DIM = "dimkey long, id long, name string, start_date timestamp_ntz, end_date timestamp_ntz"


def frames(spark):
    """Made-up versions with gaps and empty intervals; key 1 is hot in both tables."""
    rng, dim, n = random.Random(5), [], 0
    for key in (1, 2, 3, None):
        hours = sorted(rng.choices(range(24 * 40), k=200 if key == 1 else 4))
        for start, end in zip(hours, hours[1:]):
            n += 1
            if rng.random() < 0.9:
                dim.append((n, key, rng.choice(["a", None]), ts(0, start), ts(0, end)))
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3, 4, None]), ts(0, rng.randrange(24 * 42))) for i in range(1500)]
    rows += [(-1, 1, None), (-2, None, None), (-2, None, None)]
    rows += [(-3, 1, r[3]) for r in dim if r[1] == 1] + [(-4, 1, r[4]) for r in dim if r[1] == 1]
    return spark.createDataFrame(rows, "row long, k long, at timestamp_ntz"), spark.createDataFrame(dim, DIM)


@pytest.mark.parametrize("unit", ["day", "month"])
def test_equals_the_join(spark, unit):
    rows, dim = frames(spark)
    args = (rows, dim, "k", "at", {"found": "dimkey", "label": "name"})
    want, got = point_in_time(*args, dim_key="id"), point_in_time_merge(*args, dim_key="id", unit=unit)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.where("found is not null").count() > 1000


def test_no_versions_and_no_rows(spark):
    rows, dim = frames(spark)
    columns = {"found": "dimkey"}
    assert point_in_time_merge(rows, dim.limit(0), "k", "at", columns, "id").where("found is null").count() == rows.count()
    assert point_in_time_merge(rows.limit(0), dim, "k", "at", columns, "id").count() == 0


def test_rows_do_not_meet_all_versions_of_their_key(spark):
    rows, dim = frames(spark)
    plan = point_in_time_merge(rows, dim, "k", "at", {"found": "dimkey"}, "id")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "_piece" in joins[0]


def test_product_versions_carry_their_supplier(spark):
    """One lookup finds what two in a row find, also where a supplier has no version."""
    version = "dimkey long, product_id long, supplier_id long, start_date timestamp_ntz, end_date timestamp_ntz"
    products = spark.createDataFrame(
        [(1, 1, 7, ts(0), ts(10)), (2, 1, 8, ts(10), ts(30)), (3, 2, 9, ts(0), ts(30)), (4, 3, None, ts(0), ts(30))], version
    )
    suppliers = spark.createDataFrame(
        [(1, 7, ts(2), ts(4)), (2, 7, ts(4), ts(4)), (3, 7, ts(6), ts(30)), (4, 8, ts(0), ts(20))],
        "dimkey long, supplier_id long, start_date timestamp_ntz, end_date timestamp_ntz",
    )
    lines = spark.createDataFrame([(p, ts(t)) for p in (1, 2, 3, 4) for t in range(32)], "product_id long, at timestamp_ntz")
    two = point_in_time(lines, products, "product_id", "at", {"productkey": "dimkey", "supplier_id": "supplier_id"})
    two = point_in_time(two, suppliers, "supplier_id", "at", {"supplierkey": "dimkey"}).drop("supplier_id")
    both = supplied_products(products, suppliers, {"supplier_version": "dimkey"})
    one = point_in_time(lines, both, "product_id", "at", {"productkey": "dimkey", "supplierkey": "supplier_version"})
    assert sorted(one.collect(), key=repr) == sorted(two.collect(), key=repr)

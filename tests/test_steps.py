"""Single steps of the load over hand-written change rows (made up for the test)."""

from __future__ import annotations

import pytest

from builders import customers, items, ts
from starload.constants import OPEN_END
from starload.plans import steps
from starload.plans.sales import Star

CUSTOMERS = [
    (1, 1, 2, 1, 1, "a", 0), (1, 2, 2, 1, 2, "a", 0), (1, 3, 2, 1, 4, "a", 0), (1, 3, 2, 1, 4, "a", 0),
    (2, 1, 3, 1, 1, "a", 0), (2, 2, 4, 1, 1, "b", 1),
    (8, 1, 3, 1, 2, "a", 0), (8, 2, 4, 1, 2, "c", 2), (8, 3, 3, 2, 1, "b", 1), (8, 4, 4, 2, 1, "d", 3),
    (9, 1, 2, 1, 3, "a", 4),
]
ITEMS = [
    (3, 1, 2, 1, 500, 100, 9, "5.00", 1, 2),
    (5, 1, 3, 1, 500, 100, 9, "5.00", 1, 2), (5, 2, 4, 1, 500, 100, 9, "5.00", 2, 3),
    (5, 3, 3, 2, 501, 100, 9, "5.00", 1, 2), (5, 4, 4, 2, 501, 100, 9, "5.00", 3, 3),
    (9, 1, 4, 1, 500, 100, 9, "5.00", 4, 4), (9, 2, 2, 1, 502, 100, 9, "5.00", 1, 4),
]
STAGED = [(1, 2, 1), (1, 2, 2), (1, 2, 4), (2, 4, 1), (8, 4, 1), (8, 4, 2), (9, 2, 3)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("changes"))
    customers(spark, CUSTOMERS).write.parquet(f"{path}/cdc_customer.parquet")
    items(spark, ITEMS).write.parquet(f"{path}/cdc_order_item.parquet")
    return path


def images(df, key="customer_id"):
    """(LSN, operation, key) of each row."""
    return sorted((int.from_bytes(r.start_lsn, "big"), r.operation, r[key]) for r in df.collect())


def test_staged_rows_are_read_back(spark, folder):
    assert images(steps.table_scan(spark, folder)) == STAGED


def test_routing_keeps_inserts(spark, folder):
    assert images(steps.route_by_operation(spark, folder)) == [r for r in STAGED if r[1] == 2]


def test_open_versions_start_at_their_stamp(spark, folder):
    rows = steps.open_version(spark, folder).collect()
    assert sorted((r.customer_id, r.city, r.start_date) for r in rows) == [
        (1, "a", ts(0)), (1, "b", ts(1)), (1, "d", ts(3)), (2, "a", ts(0)), (2, "c", ts(2)), (3, "a", ts(4)), (4, "a", ts(0))]
    assert {str(r.end_date) for r in rows} == {str(OPEN_END)}


def test_last_updates_of_each_transaction(spark, folder):
    assert images(steps.cdc_last_update(spark, folder), "id") == [(5, 4, 501), (9, 4, 500)]
    united = [(1, 2, 1), (1, 2, 2), (1, 2, 4), (2, 4, 1), (8, 4, 1), (9, 2, 3)]
    assert images(steps.cdc_union_distinct(spark, folder), "id") == united


def test_second_batch_closes_some_versions_and_leaves_others(spark, folder):
    left = {(r.dimkey, r.customer_id, r.city) for r in steps.scd2_untouched(spark, folder).collect()}
    assert left == {(1, 1, "a"), (3, 4, "a")}
    closed = {(r.dimkey, r.customer_id, r.end_date) for r in steps.scd2_close(spark, folder).collect()}
    assert closed == {(2, 2, ts(2)), (4, 1, ts(3))}


def test_positions_follow_the_order(spark, folder):
    by_log = sorted((r.position, r.customer_id) for r in steps.sort_by_lsn(spark, folder).collect())
    assert by_log == list(enumerate([1, 2, 4, 1, 2, 1, 3], 1))
    by_key = sorted((r.position, r.dimkey, r.customer_id) for r in steps.sort_by_dimkey(spark, folder).collect())
    assert by_key == [(n, n, c) for n, c in enumerate([1, 2, 4, 3, 1, 2, 1], 1)]


def test_single_lookups_find_the_keys_of_the_fact(spark, sf0001):
    fact = Star.from_folder(spark, sf0001).fact_without_key()
    line = ["order_id", "order_item_id"]
    for found, keys in (
        (steps.pit_customer(spark, sf0001), ["customerkey"]),
        (steps.pit_supplier(spark, sf0001), ["productkey", "supplierkey"]),
    ):
        assert sorted(found.select(*line, *keys).collect(), key=repr) == sorted(fact.select(*line, *keys).collect(), key=repr)

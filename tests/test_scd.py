"""Type 2 merge cases, laws of the built dimensions and point-in-time lookups."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from builders import customers, ts
from starload.constants import OPEN_END
from starload.operators import cdc, quality, scd
from starload.operators.lookup import point_in_time
from starload.plans.sales import CUSTOMER, DIMENSIONS, Star
from starload.schema import empty


def base(spark):
    """Three open customers A=1, B=2, C=3, inserted on day 0."""
    staged = cdc.compact_changes(customers(spark, [(1, k, 2, k, k, "home", 0) for k in (1, 2, 3)]), CUSTOMER)
    return scd.scd2_merge(empty(spark, CUSTOMER.dimension_schema()), staged, CUSTOMER, offset=0)


def merge(spark, dim, rows):
    staged = cdc.compact_changes(customers(spark, rows), CUSTOMER)
    return scd.scd2_merge(dim, staged, CUSTOMER)


def shape(dim):
    rows = dim.collect()
    return len(rows), sum(1 for r in rows if r.end_date == OPEN_END)


def test_base_has_three_open_rows(spark):
    dim = base(spark)
    assert shape(dim) == (3, 3)
    assert sorted(r.dimkey for r in dim.collect()) == [1, 2, 3]


def test_one_update(spark):
    dim = merge(spark, base(spark), [(5, 1, 3, 1, 1, "home", 1), (5, 2, 4, 1, 1, "away", 1)])
    assert shape(dim) == (4, 3)
    new = dim.where(F.col("dimkey") == 4).first()
    old = dim.where(F.col("dimkey") == 1).first()
    assert new.city == "away" and new.end_date == OPEN_END
    assert old.end_date == new.start_date == ts(1)


def test_two_keys_updated(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 1, "x", 1), (5, 2, 4, 2, 2, "y", 1)])
    assert shape(dim) == (5, 3)


def test_one_key_two_lsns(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 1, "x", 1), (6, 1, 4, 1, 1, "y", 2)])
    assert shape(dim) == (5, 3)
    chain = sorted((r.start_date, r.end_date, r.city) for r in dim.where(F.col("customer_id") == 1).collect())
    assert chain == [(ts(0), ts(1), "home"), (ts(1), ts(2), "x"), (ts(2), OPEN_END, "y")]


def test_insert_and_update_in_one_batch(spark):
    dim = merge(spark, base(spark), [(5, 1, 2, 1, 4, "new", 1), (6, 1, 4, 1, 4, "newer", 2)])
    assert shape(dim) == (5, 4)


def test_insert_of_existing_key_keeps_one_open_row(spark):
    dim = merge(spark, base(spark), [(5, 1, 2, 1, 1, "again", 1)])
    assert shape(dim) == (4, 3)


def test_unknown_key_update_opens_a_version(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 9, "where", 1)])
    assert shape(dim) == (4, 4)


def test_delete_is_not_applied(spark):
    dim = merge(spark, base(spark), [(5, 1, 1, 1, 1, "home", 1)])
    assert shape(dim) == (3, 3)


def test_backwards_stamp_gives_empty_interval(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 1, "x", 3), (6, 1, 4, 1, 1, "y", 2)])
    chain = sorted((r.dimkey, r.start_date, r.end_date) for r in dim.where(F.col("customer_id") == 1).collect())
    assert chain == [(1, ts(0), ts(3)), (4, ts(3), ts(3)), (5, ts(3), OPEN_END)]


def test_inserts_are_numbered_before_updates(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 1, "x", 1), (6, 1, 2, 1, 7, "new", 1)])
    keys = {r.customer_id: r.dimkey for r in dim.where(F.col("dimkey") > 3).collect()}
    assert keys == {7: 4, 1: 5}


def test_replay_of_a_batch_gives_the_same_snapshot(spark):
    start = base(spark)
    rows = [(5, 1, 4, 1, 1, "x", 1), (6, 1, 2, 1, 7, "new", 1)]
    first = sorted(merge(spark, start, rows).collect())
    again = sorted(merge(spark, start, rows).collect())
    assert first == again


def test_empty_batch_changes_nothing(spark):
    start = base(spark)
    staged = cdc.compact_changes(customers(spark, []), CUSTOMER)
    assert sorted(scd.scd2_merge(start, staged, CUSTOMER).collect()) == sorted(start.collect())


def test_lookup_half_open_and_closed(spark):
    dim = merge(spark, base(spark), [(5, 1, 4, 1, 1, "x", 1)])
    facts = spark.createDataFrame(
        [(1, ts(1)), (1, ts(0)), (2, ts(5)), (9, ts(1)), (1, datetime.datetime(2019, 1, 1))],
        "customer_id bigint, at timestamp_ntz",
    )
    half = point_in_time(facts, dim, "customer_id", "at", {"k": "dimkey"})
    assert sorted((r.customer_id, r.at, r.k) for r in half.collect()) == sorted(
        [(1, ts(1), 4), (1, ts(0), 1), (2, ts(5), 2), (9, ts(1), None), (1, datetime.datetime(2019, 1, 1), None)]
    )
    closed = point_in_time(facts, dim, "customer_id", "at", {"k": "dimkey"}, bounds="closed")
    assert closed.count() == half.count() + 1
    assert sorted(r.k for r in closed.where(F.col("at") == ts(1)).where(F.col("customer_id") == 1).collect()) == [1, 4]


@pytest.fixture(scope="module")
def star_two_batches(spark, sf0001):
    from starload.plans.sales import read_changes, ORDER_ITEM
    from starload.plans.staging import median_lsn

    cut = median_lsn(read_changes(spark, sf0001, ORDER_ITEM))
    return Star.from_folder(spark, sf0001, cuts=(cut,)), cut


def test_dimension_laws(spark, sf0001):
    star = Star.from_folder(spark, sf0001)
    for spec in DIMENSIONS:
        row = quality.scd2_integrity(star.dimension(spec.name), spec.key, spec.name).first()
        assert row.duplicate_dimkeys == 0 and row.bad_open_keys == 0 and row.gaps_or_overlaps == 0
        assert row.open_rows == row.natural_keys


def test_batch_by_batch_equals_one_pass(spark, star_two_batches):
    star, cut = star_two_batches
    for spec in DIMENSIONS:
        merged = star.dimension(spec.name)
        one_pass = scd.build_dimension(star.staged(spec.name).drop("batch_id"), spec, cuts=(cut,))
        assert sorted(merged.collect()) == sorted(one_pass.collect())


def test_splitting_into_batches_keeps_versions(spark, sf0001, star_two_batches):
    star, _ = star_two_batches
    whole = Star.from_folder(spark, sf0001)
    for spec in DIMENSIONS:
        a = star.dimension(spec.name).drop("dimkey")
        b = whole.dimension(spec.name).drop("dimkey")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_input_partitioning_does_not_change_keys(spark, sf0001):
    from starload.plans.sales import read_feeds

    feeds = read_feeds(spark, sf0001)
    shuffled = {k: v.repartition(7).orderBy(F.rand(3)) for k, v in feeds.items()}
    a = Star(spark, feeds).dimension("customer")
    b = Star(spark, shuffled).dimension("customer")
    assert sorted(a.collect()) == sorted(b.collect())


def test_merge_rejects_versions_without_a_stamp(spark):
    raw = customers(spark, [(5, 1, 4, 1, 1, "x", None)])
    staged = raw.select(*CUSTOMER.staged_columns())
    with pytest.raises(ValueError):
        scd.scd2_merge(base(spark), staged, CUSTOMER)


def test_repair_of_repeated_and_stale_rows(spark):
    import pytest

    from builders import ts
    from starload.constants import OPEN_END
    from starload.operators.scd import repair_dimension
    from starload.plans.sales import CUSTOMER

    def row(key, customer, city, start, end):
        return (key, customer, "First", None, city, "Land", None, start, end)

    # Made-up versions: a tie in start_date, one empty interval, one key that is never closed.
    right = [row(1, 7, "a", ts(0), ts(5)), row(4, 7, "b", ts(5), ts(5)), row(9, 7, "c", ts(5), OPEN_END), row(2, 8, "a", ts(1), OPEN_END)]
    stale = [r[:-1] + (OPEN_END,) for r in right]
    rows = spark.createDataFrame(right * 3 + stale, CUSTOMER.dimension_schema())
    once = repair_dimension(rows, CUSTOMER)
    assert sorted(map(tuple, once.collect())) == sorted(right)
    assert sorted(map(tuple, repair_dimension(once, CUSTOMER).collect())) == sorted(right)
    torn = spark.createDataFrame([*right, row(1, 7, "other", ts(0), ts(5))], CUSTOMER.dimension_schema())
    with pytest.raises(ValueError, match="dimkey"):
        repair_dimension(torn, CUSTOMER)


def test_three_stored_batches_give_the_same_versions(spark, sf0001):
    from starload.plans import dimensions

    by_batch = dimensions.dim_customer_by_batch(spark, sf0001).collect()
    whole = dimensions.dim_customer(spark, sf0001).collect()
    assert sorted(r.dimkey for r in by_batch) == list(range(1, len(whole) + 1))
    assert sorted((tuple(r)[1:] for r in by_batch), key=repr) == sorted((tuple(r)[1:] for r in whole), key=repr)

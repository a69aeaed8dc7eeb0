"""Change compaction, validation, purge and net changes on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import customers, lsn, ts
from starload.operators import cdc
from starload.plans.sales import CUSTOMER


def kept(df):
    return sorted((r.operation, r.command_id, r.customer_id) for r in df.collect())


def test_one_key_updated_twice_keeps_last_command(spark):
    rows = customers(spark, [(1, 1, 3, 1, 10, "a", 1), (1, 2, 4, 1, 10, "b", 1), (1, 3, 3, 2, 10, "b", 1), (1, 4, 4, 2, 10, "c", 1)])
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == [(4, 2, 10)]
    assert kept(cdc.compact_changes(rows, CUSTOMER, "transaction")) == [(4, 2, 10)]


def test_two_keys_in_one_transaction_keep_both_by_key(spark):
    rows = customers(spark, [(1, 1, 3, 1, 10, "a", 1), (1, 2, 4, 1, 10, "b", 1), (1, 3, 3, 2, 11, "a", 1), (1, 4, 4, 2, 11, "c", 1)])
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == [(4, 1, 10), (4, 2, 11)]
    assert kept(cdc.compact_changes(rows, CUSTOMER, "transaction")) == [(4, 2, 11)]


def test_update_then_insert(spark):
    rows = customers(spark, [(1, 1, 3, 1, 10, "a", 1), (1, 2, 4, 1, 10, "b", 1), (1, 3, 2, 2, 11, "c", 1)])
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == [(2, 2, 11), (4, 1, 10)]
    assert kept(cdc.compact_changes(rows, CUSTOMER, "transaction")) == [(2, 2, 11)]


def test_lone_before_image(spark):
    rows = customers(spark, [(1, 1, 3, 1, 10, "a", 1)])
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == []
    assert kept(cdc.compact_changes(rows, CUSTOMER, "transaction")) == [(3, 1, 10)]


def test_exact_duplicates_count_once(spark):
    rows = customers(spark, [(1, 1, 2, 1, 10, "a", 1), (1, 1, 2, 1, 10, "a", 1), (2, 1, 4, 1, 10, "b", 2), (2, 1, 4, 1, 10, "b", 2)])
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == [(2, 1, 10), (4, 1, 10)]


def test_invalid_rows_are_quarantined_not_staged(spark):
    import datetime

    rows = customers(
        spark,
        [
            (1, 1, 2, 1, 10, "a", None),
            (2, 1, 9, 1, 11, "a", 1),
            (3, 1, 2, 1, 12, "a", datetime.datetime(2030, 12, 30)),
            (4, 1, 2, 1, 13, "a", 1),
            (4, 1, 2, 1, 13, "a", 1),
        ],
    )
    assert kept(cdc.compact_changes(rows, CUSTOMER)) == [(2, 1, 13)]
    reasons = sorted((r.id, r.reason) for r in cdc.quarantine(rows).collect())
    assert reasons == [(10, "null_last_modified"), (11, "bad_operation"), (12, "past_sentinel")]


def test_values_are_copied_unchanged(spark):
    raw = customers(spark, [(1, 1, 2, 1, 10, "  Städte ", 1)])
    staged = cdc.compact_changes(raw, CUSTOMER).first()
    assert staged.city == "  Städte "
    assert staged.phone is None


def test_pending_keeps_unconsumed_transactions_and_copies(spark):
    rows = customers(
        spark,
        [(1, 1, 2, 1, 10, "a", 1), (1, 2, 3, 2, 11, "a", 1), (2, 1, 3, 1, 12, "a", 2), (3, 1, 2, 1, 13, "a", 3), (3, 1, 2, 1, 13, "a", 3)],
    )
    batch = cdc.compact_changes(rows.where(cdc.lsn_range(hi=lsn(2))), CUSTOMER)
    pending = cdc.pending_changes(rows, cdc.consumed_lsns(batch))
    # LSN 1 is consumed with its compacted-away before image; LSN 2 holds only a
    # before image, so it stays; LSN 3 is above the cut and keeps both copies.
    assert sorted(r.id for r in pending.collect()) == [12, 13, 13]


def test_lsn_hex_text(spark):
    df = spark.createDataFrame([(lsn(255),)], "start_lsn binary")
    assert df.select(cdc.lsn_hex("start_lsn")).first()[0] == "0x000000000000000000ff"


def test_net_changes(spark):
    rows = customers(
        spark,
        [
            (1, 1, 2, 1, 10, "a", 1),
            (2, 1, 1, 1, 10, "a", 2),
            (1, 2, 2, 1, 11, "a", 1),
            (3, 1, 4, 1, 11, "b", 3),
            (2, 2, 4, 1, 12, "b", 2),
            (4, 1, 1, 1, 13, "x", 4),
        ],
    )
    net = cdc.net_changes(rows, rows.columns)
    got = sorted((r.id, r.operation, r.city) for r in net.collect())
    assert got == [(11, 2, "b"), (12, 4, "b"), (13, 1, "x")]


def test_batch_of_cuts(spark):
    df = spark.createDataFrame([(lsn(n),) for n in (1, 5, 6, 10, 11)], "start_lsn binary")
    got = [r.b for r in df.select(cdc.batch_of([lsn(5), lsn(10)]).alias("b")).orderBy("start_lsn").collect()]
    assert got == [1, 1, 2, 2, 3]


def test_staged_stamps_are_timestamp_ntz(spark):
    staged = cdc.compact_changes(customers(spark, [(1, 1, 2, 1, 10, "a", ts(1))]), CUSTOMER)
    assert dict(staged.dtypes)["last_modified"] == "timestamp_ntz"
    assert staged.where(F.col("last_modified") < cdc.ts_ntz("2030-01-01")).count() == 1

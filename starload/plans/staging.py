"""Staging queries: one staged batch per entity, quarantine, transaction
maxima, consumed and pending LSNs, batch counts and a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import cdc, quality
from starload.operators.keys import with_surrogate_key
from starload.plans.common import union_all
from starload.plans.sales import (
    CUSTOMER,
    ENTITIES,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    SUPPLIER,
    EntitySpec,
    read_changes,
    read_feeds,
    stage,
)


def stage_entity(spark: SparkSession, folder: str, spec: EntitySpec) -> DataFrame:
    """Stage one change table as one batch: valid rows only, exact repeats
    once, inserts and deletes kept, the last after image per (start_lsn, id),
    columns renamed. Values are copied unchanged."""
    return stage(read_changes(spark, folder, spec), spec)


def stage_customer(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entity(spark, folder, CUSTOMER)


def stage_product(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entity(spark, folder, PRODUCT)


def stage_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entity(spark, folder, SUPPLIER)


def stage_order(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entity(spark, folder, ORDER)


def stage_order_item(spark: SparkSession, folder: str) -> DataFrame:
    return stage_entity(spark, folder, ORDER_ITEM)


def compact_transaction_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes compacted by the per-transaction rule: per LSN, only
    update images equal to both the largest operation and the largest command
    id survive, next to every non-update row. Kept to compare staged history
    built that way with key-scoped staging."""
    return stage(read_changes(spark, folder, CUSTOMER), CUSTOMER, scope="transaction")


def cdc_txn_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction of the order line change table: largest operation,
    largest command id (independently) and row count with copies."""
    return cdc.txn_max(read_changes(spark, folder, ORDER_ITEM))


def invalid_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every change row staging quarantines, each copy, with the first reason
    that applies: bad_operation, null_last_modified or past_sentinel."""
    feeds = read_feeds(spark, folder)
    return union_all(
        cdc.quarantine(feeds[s.name]).select(
            F.lit(s.table).alias("table_name"), "start_lsn", "seqval", "operation", "command_id", "id", "reason"
        )
        for s in ENTITIES
    )


def consumed_lsns(spark: SparkSession, folder: str) -> DataFrame:
    """Per change table, the LSNs its staged batch consumed, as '0x' hex text:
    the acknowledgement list for purging the source."""
    feeds = read_feeds(spark, folder)
    return union_all(
        cdc.consumed_lsn_text(stage(feeds[s.name], s)).select(F.lit(s.table).alias("table_name"), "lsn_hex")
        for s in ENTITIES
    )


def median_lsn(changes: DataFrame) -> bytes | None:
    """The median distinct LSN (lower middle for an even count).

    Distinct LSNs are numbered in order with distributed dense keys and the
    middle one is picked, so no LSN list passes through the driver.
    """
    numbered = with_surrogate_key(changes.select("start_lsn").distinct(), "_pos", [F.col("start_lsn")])
    n = numbered.count()  # of the stored list, which is not made again
    if n == 0:
        return None
    row = numbered.where(F.col("_pos") == (n + 1) // 2).select("start_lsn").first()
    return bytes(row[0])


def pending_changes(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Order line change rows left in the source after staging the batch up to
    ``cut`` (default: the median distinct LSN) and acknowledging its consumed
    LSNs. Rows above the cut remain, and so do rows at or below it whose LSN
    had no staged row; repeated copies stay."""
    changes = read_changes(spark, folder, ORDER_ITEM)
    if cut is None:
        cut = median_lsn(changes)
    if cut is None:
        return changes
    batch = stage(changes.where(cdc.lsn_range(hi=cut)), ORDER_ITEM)
    return cdc.pending_changes(changes, cdc.consumed_lsns(batch))


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: staged rows, inserts, updates, deletes and quarantined rows
    of one staged batch."""
    feeds = read_feeds(spark, folder)
    return union_all(
        quality.batch_counts(stage(feeds[s.name], s), cdc.quarantine(feeds[s.name]), s.name) for s in ENTITIES
    )


def staged_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first two staged rows of each entity in log order."""
    feeds = read_feeds(spark, folder)
    return union_all(quality.preview(stage(feeds[s.name], s), s.key, s.name) for s in ENTITIES)

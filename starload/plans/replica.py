"""Current copies of the source tables, kept by applying their changes as
upserts and removals, and the net effect of a range of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import OP_DELETE
from starload.operators import cdc
from starload.plans.sales import CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, SUPPLIER, EntitySpec, read_changes
from starload.schema import conform
from starload.sources import tables


def replica_rows(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per id, its last insert, after image or delete in log order, as a
    replica row (``last_lsn`` = the image's LSN) with the operation kept, so
    deletes can remove stored rows. No validation applies."""
    last = cdc.last_images(changes, changes.columns)
    return last.select(
        F.col("id").alias(spec.key),
        *spec.payload_names,
        "last_modified",
        F.col("start_lsn").alias("last_lsn"),
        F.col("seqval").alias("_seqval"),
        F.col("operation").alias("_operation"),
    )


def replica(changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """The current copy of a source table: last images that are not deletes."""
    rows = replica_rows(changes, spec)
    return conform(rows.where(F.col("_operation") != OP_DELETE), spec.replica_schema())


def merge_replica(stored: DataFrame, changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """Apply one batch of changes to a stored replica: upsert each changed key's
    last image, then remove keys whose last image is a delete.

    Batches are consecutive LSN ranges, so a key changed in the batch takes
    its state from the batch. Rerunning a batch on the state before it gives
    the same table.
    """
    batch = replica_rows(changes, spec)
    kept = stored.join(batch.select(spec.key), spec.key, "left_anti")
    upserts = conform(batch.where(F.col("_operation") != OP_DELETE), spec.replica_schema())
    return conform(kept, spec.replica_schema()).unionByName(upserts)


def load_replica_batch(
    spark: SparkSession, changes: DataFrame, spec: EntitySpec, root: str, batch_id: int, cuts=()
) -> DataFrame:
    """Merge batch ``batch_id`` (cut(b-1) < start_lsn <= cut(b)) of a change
    table into the stored replica under ``root`` and return the new state.

    Reads snapshot b-1 (batch 1 starts from an empty table), writes snapshot
    b to its own folder, so rerunning a batch rewrites the same snapshot.
    """
    from starload.plans.load import batch_range

    lo, hi = batch_range(cuts, batch_id)
    table = f"replica_{spec.name}"
    previous = tables.read_snapshot(spark, root, table, batch_id - 1, spec.replica_schema())
    merged = merge_replica(previous, changes.where(cdc.lsn_range(lo, hi)), spec)
    tables.write_snapshot(merged, root, table, batch_id, sort_by=[spec.key])
    return tables.read_snapshot(spark, root, table, batch_id, spec.replica_schema())


def replica_customer(spark: SparkSession, folder: str) -> DataFrame:
    return replica(read_changes(spark, folder, CUSTOMER), CUSTOMER)


def replica_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return replica(read_changes(spark, folder, SUPPLIER), SUPPLIER)


def replica_product(spark: SparkSession, folder: str) -> DataFrame:
    return replica(read_changes(spark, folder, PRODUCT), PRODUCT)


def replica_order(spark: SparkSession, folder: str) -> DataFrame:
    return replica(read_changes(spark, folder, ORDER), ORDER)


def replica_order_item(spark: SparkSession, folder: str) -> DataFrame:
    return replica(read_changes(spark, folder, ORDER_ITEM), ORDER_ITEM)


def net_changes(spark: SparkSession, folder: str, lo=None, hi=None) -> DataFrame:
    """Net effect per order of the order changes with lo < start_lsn <= hi
    (default: the whole table): one insert, update or delete per key, or
    nothing for a key inserted and deleted within the range."""
    changes = read_changes(spark, folder, ORDER)
    net = cdc.net_changes(changes, changes.columns, lo, hi)
    return net.select(
        "start_lsn", "operation", F.col("id").alias(ORDER.key), *ORDER.payload_names, "last_modified"
    )

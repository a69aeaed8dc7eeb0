"""Erasing the personal data of deleted customers from all stored history.

The dimension keeps every version of a customer, also after the source deleted
the customer. Here names, city and phone of such customers become null in every
snapshot of the dimension, in the staged batches and in the quarantine. Keys,
countries and validity intervals stay, so facts and reports by country give the
same results as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.constants import OP_DELETE
from starload.operators import cdc
from starload.plans import load
from starload.plans.sales import CUSTOMER, read_changes
from starload.sources import tables
from starload.sources.storage import scratch_folder

PERSONAL = ("first_name", "last_name", "city", "phone")
QUARANTINE_SCHEMA = T.StructType([*CUSTOMER.change_schema().fields, T.StructField("reason", T.StringType())])


def deleted_ids(changes: DataFrame) -> DataFrame:
    """Ids whose last change is a delete, even one that staging rejects. An id
    inserted again after its delete is not among them."""
    return cdc.last_images(changes, []).where(F.col("operation") == OP_DELETE).select("id")


def flag_erased(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add ``erased``: whether ``key`` is one of the distinct ``ids``."""
    gone = ids.select(F.col("id").alias("_gone"))
    return rows.join(gone, F.col(key) == F.col("_gone"), "left").withColumn("erased", F.col("_gone").isNotNull()).drop("_gone")


def erase_personal(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Null the personal columns of the rows whose ``key`` is one of ``ids``."""
    kept = {c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL}
    return flag_erased(rows, ids, key).withColumns(kept).select(*rows.columns)


def erased_ids(spark: SparkSession, root: str) -> DataFrame:
    return tables.table_scan(spark, f"{root.rstrip('/')}/erased_customers", schema="id long")


def erase_customers(spark: SparkSession, changes: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Erase deleted customers from what the load stored under ``root`` in batches 1
    to ``batch_id``. ``changes`` are all customer changes up to that batch.

    The list of erased ids is stored first. Each table is then replaced whole (see
    :func:`tables.rewrite_table`): after a stop, calling this again finishes the
    work, and a further call changes nothing.
    """
    root = root.rstrip("/")
    tables.write_table(deleted_ids(changes), f"{root}/erased_customers")
    ids = erased_ids(spark, root)
    for b in range(1, batch_id + 1):
        stored = (
            (tables.snapshot_path(root, "dim_customer", b), CUSTOMER.key, CUSTOMER.dimension_schema()),
            (load.staging_path(root, "customer", b), CUSTOMER.key, CUSTOMER.staged_schema()),
            (load.staging_path(root, "customer", b, "quarantine"), "id", QUARANTINE_SCHEMA),
        )
        for path, key, schema in stored:
            aside = f"{root}/erasure/{path.removeprefix(root + '/')}"
            tables.rewrite_table(spark, path, aside, lambda rows, key=key: erase_personal(rows, ids, key), schema, fmt)


def erase_deleted_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the customer dimension as one stored batch, erase the customers that
    the source deleted, and return the dimension with an ``erased`` flag."""
    root, changes = root or scratch_folder(spark, "erasure"), read_changes(spark, folder, CUSTOMER)
    load.store_staged(changes, root, "customer", 1)
    load.merge_dimension(spark, root, 1, "customer")
    erase_customers(spark, changes, root, 1)
    return flag_erased(load.stored_dimension(spark, root, "customer", 1), erased_ids(spark, root), CUSTOMER.key)

"""Dimension queries: the three type 2 dimensions, their integrity, and
views over the customer and product histories."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators import quality, scd
from starload.functions.dates import day_or_first
from starload.operators.ranking import previous_in_order, running_total
from starload.plans.common import union_all
from starload.operators.cdc import batch_of
from starload.operators.keys import with_surrogate_key
from starload.plans.sales import CUSTOMER, DIMENSIONS, ORDER_ITEM, PRODUCT, Star, read_changes, stage
from starload.sources import tables
from starload.sources.storage import scratch_folder

CUSTOMER_COLUMNS = ("first_name", "last_name", "city", "country", "phone")


def dim_customer(spark: SparkSession, folder: str, cuts: Sequence = ()) -> DataFrame:
    """The customer dimension after merging every batch."""
    return Star.from_folder(spark, folder, cuts).dimension("customer")


def dim_product(spark: SparkSession, folder: str, cuts: Sequence = ()) -> DataFrame:
    """The product dimension after merging every batch."""
    return Star.from_folder(spark, folder, cuts).dimension("product")


def dim_supplier(spark: SparkSession, folder: str, cuts: Sequence = ()) -> DataFrame:
    """The supplier dimension after merging every batch."""
    return Star.from_folder(spark, folder, cuts).dimension("supplier")


def scd2_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Laws of the three dimensions, one row each."""
    star = Star.from_folder(spark, folder)
    return union_all(quality.scd2_integrity(star.dimension(s.name), s.key, s.name) for s in DIMENSIONS)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every customer. Deletes are not applied to the
    dimension, so deleted customers keep their last version."""
    return scd.current_versions(Star.from_folder(spark, folder).dimension("customer"))


def customer_as_of(spark: SparkSession, folder: str, ts: datetime.datetime = datetime.datetime(2020, 1, 1)) -> DataFrame:
    """Each customer's version valid at ``ts``."""
    return scd.as_of(Star.from_folder(spark, folder).dimension("customer"), ts)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods: per product, runs of consecutive non-empty versions with
    the same list price (null equal to null) merged into one interval."""
    dim = Star.from_folder(spark, folder).dimension("product").where(F.col("start_date") != F.col("end_date"))
    day = day_or_first(F.col("start_date"))
    x = previous_in_order(dim, [PRODUCT.key], ["start_date", "dimkey"], ["unit_price"], day, "_prev_")
    x = x.withColumn("_new", (~F.col("has_previous") | ~F.col("_prev_unit_price").eqNullSafe(F.col("unit_price"))).cast("int"))
    runs = running_total(x, [PRODUCT.key], ["start_date", "dimkey"], "_new", day, "_run", "_n")
    return runs.groupBy(PRODUCT.key, "_run").agg(
        F.first("unit_price", ignorenulls=False).alias("unit_price"),
        F.min("start_date").alias("valid_from"),
        F.max("end_date").alias("valid_to"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_run")


def customer_country_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a customer's country between consecutive versions, in
    (start_date, dimkey) order; values compare exactly, null counts as a value."""
    dim = Star.from_folder(spark, folder).dimension("customer")
    x = previous_in_order(dim, [CUSTOMER.key], ["start_date", "dimkey"], ["country"], day_or_first(F.col("start_date")), "_prev_")
    return x.where(F.col("has_previous") & ~F.col("_prev_country").eqNullSafe(F.col("country"))).select(
        CUSTOMER.key,
        "dimkey",
        F.col("_prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
        F.col("start_date").alias("moved_at"),
    )


def customer_snapshot_diff(
    spark: SparkSession,
    folder: str,
    t1: datetime.datetime = datetime.datetime(2019, 1, 1),
    t2: datetime.datetime = datetime.datetime(2023, 1, 1),
) -> DataFrame:
    """Customers added or changed between the dimension's states at t1 and t2,
    naming the changed columns. A new version with equal values is no change."""
    dim = Star.from_folder(spark, folder).dimension("customer")
    before = scd.as_of(dim, t1).select(
        CUSTOMER.key, F.col("dimkey").alias("dimkey_before"), *[F.col(c).alias(f"_b_{c}") for c in CUSTOMER_COLUMNS]
    )
    after = scd.as_of(dim, t2).select(CUSTOMER.key, F.col("dimkey").alias("dimkey_after"), *CUSTOMER_COLUMNS)
    x = after.join(before, CUSTOMER.key, "left")
    added = F.col("dimkey_before").isNull()
    differs = [~F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in CUSTOMER_COLUMNS]
    names = F.concat_ws(",", *[F.when(added | d, F.lit(c)) for c, d in zip(CUSTOMER_COLUMNS, differs)])
    any_diff = differs[0]
    for d in differs[1:]:
        any_diff = any_diff | d
    return x.where(added | any_diff).select(
        CUSTOMER.key,
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        "dimkey_before",
        "dimkey_after",
        names.alias("changed_columns"),
    )


def repair_stored_customers(spark: SparkSession, damaged: str, repaired: str) -> DataFrame:
    """Repair the stored customer dimension at ``damaged`` (see
    :func:`scd.repair_dimension`) and write it to the new folder ``repaired``."""
    schema = CUSTOMER.dimension_schema()
    tables.write_table(scd.repair_dimension(tables.table_scan(spark, damaged, schema=schema), CUSTOMER), repaired)
    return tables.table_scan(spark, repaired, schema=schema)


def dim_customer_by_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer dimension merged in three batches, each into the stored
    snapshot of the one before. The cuts are the terciles of the order lines'
    distinct LSNs."""
    root, schema = root or scratch_folder(spark, "customers"), CUSTOMER.dimension_schema()
    lsns = read_changes(spark, folder, ORDER_ITEM).select("start_lsn").distinct()
    n, staged = lsns.count(), stage(read_changes(spark, folder, CUSTOMER), CUSTOMER)
    places = [-(-n // 3), -(-2 * n // 3)]
    numbered = with_surrogate_key(lsns, "place", ["start_lsn"]).where(F.col("place").isin(places))
    at = {r.place: bytes(r.start_lsn) for r in numbered.collect()}
    cuts = [at[p] for p in places] if n else []
    for b in range(1, len(cuts) + 2):
        batch = staged.where(batch_of(cuts) == b)
        previous = tables.read_snapshot(spark, root, "dim_customer", b - 1, schema)
        tables.write_snapshot(scd.scd2_merge(previous, batch, CUSTOMER, validate=False), root, "dim_customer", b, ["dimkey"])
    return tables.read_snapshot(spark, root, "dim_customer", len(cuts) + 1, schema)

"""The load's individual steps, each runnable on its own over the change
tables of a folder.

Every function here applies one operator of the load to the sales tables, so
a step can be inspected, timed or tested in isolation. Steps that need a
second batch split the change tables at the median distinct LSN of the order
line table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import CALENDAR_START, OP_INSERT
from starload.functions import dates as D
from starload.functions.lsn import lsn_hex as lsn_text
from starload.functions.money import line_amount as amount_of
from starload.operators import cdc, scd
from starload.operators.calendar import date_dimension, date_lookup as join_calendar, date_spine as spine
from starload.operators.keys import max_key as largest_key
from starload.operators.keys import with_surrogate_key
from starload.operators.lookup import point_in_time_merge
from starload.plans import load
from starload.plans.sales import (
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    Star,
    order_lines,
    read_changes,
    read_feeds,
    stage,
)
from starload.plans.staging import median_lsn
from starload.schema import conform
from starload.sources import tables
from starload.sources.storage import scratch_folder


def _two_batches(spark: SparkSession, folder: str) -> Star:
    cut = median_lsn(read_changes(spark, folder, ORDER_ITEM))
    return Star.from_folder(spark, folder, cuts=(cut,) if cut is not None else ())


def _order_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_changes(spark, folder, ORDER).where(F.col("last_modified").isNotNull()).select(
        D.event_date("last_modified").alias("date")
    ).distinct()


# Sources and sinks


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged customer batch and load it back by path."""
    root = scratch_folder(spark, "scan")
    tables.write_table(stage(read_changes(spark, folder, CUSTOMER), CUSTOMER), f"{root}/staging/customer")
    return tables.table_scan(spark, f"{root}/staging/customer", schema=CUSTOMER.staged_schema())


def table_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact of a one-batch load, read through the missing-or-empty
    guard every core table read uses."""
    root = scratch_folder(spark, "guard")
    load.load_all(spark, read_feeds(spark, folder), root)
    return load.stored_fact(spark, root)


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order line batch twice into its folder; the second write
    replaces the first."""
    root = scratch_folder(spark, "staging")
    staged = stage(read_changes(spark, folder, ORDER_ITEM), ORDER_ITEM)
    path = load.staging_path(root, ORDER_ITEM.name, 1)
    tables.write_table(staged, path)
    tables.write_table(staged.sortWithinPartitions("start_lsn"), path)
    return tables.table_scan(spark, path, schema=ORDER_ITEM.staged_schema())


def core_table_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Load two batches on stored tables and return the customer dimension's
    second snapshot, written beside the first rather than over it."""
    root = scratch_folder(spark, "rewrite")
    cut = median_lsn(read_changes(spark, folder, ORDER_ITEM))
    load.load_all(spark, read_feeds(spark, folder), root, cuts=(cut,) if cut is not None else ())
    return load.stored_dimension(spark, root, "customer", 2 if cut is not None else 1)


def partitioned_write_once(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar partitioned by year only if absent, twice, and read
    it back: the second write is skipped."""
    root = scratch_folder(spark, "calendar")
    days = dim_date(spark, folder)
    tables.write_once(days, f"{root}/dim_date", partition_col="year")
    tables.write_once(days, f"{root}/dim_date", partition_col="year")
    return spark.read.parquet(f"{root}/dim_date")


def cdc_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Customer change rows left after staging everything and removing each
    consumed transaction, compacted-away rows included."""
    changes = read_changes(spark, folder, CUSTOMER)
    return cdc.pending_changes(changes, cdc.consumed_lsns(stage(changes, CUSTOMER)))


# Projections and filters


def cdc_split_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Customer change rows tagged 'update' (operations 3 and 4) or 'other';
    a row with a null operation is in neither."""
    updates, others = cdc.split_updates(read_changes(spark, folder, CUSTOMER))
    return updates.withColumn("part", F.lit("update")).unionByName(others.withColumn("part", F.lit("other")))


def rename_project(spark: SparkSession, folder: str) -> DataFrame:
    """Customer change rows in staged form: ``id`` as customer_id, capture
    columns kept in staged order."""
    return read_changes(spark, folder, CUSTOMER).select(*CUSTOMER.staged_columns())


def route_by_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer inserts."""
    return cdc.route_by_operation(stage(read_changes(spark, folder, CUSTOMER), CUSTOMER), [OP_INSERT])


def open_version(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customer inserts and updates as unchained versions."""
    staged = stage(read_changes(spark, folder, CUSTOMER), CUSTOMER)
    return scd.open_version(cdc.route_by_operation(staged, [2, 4]), CUSTOMER)


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions of the product dimension."""
    return scd.current_versions(Star.from_folder(spark, folder).dimension("product"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for staged order lines in log order."""
    staged = stage(read_changes(spark, folder, ORDER_ITEM), ORDER_ITEM)
    return with_surrogate_key(
        staged, "surrogate_key", [F.col("operation"), F.col("start_lsn"), F.col("command_id"), F.col("order_item_id")]
    )


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows: measures and the four role-named keys."""
    return Star.from_folder(spark, folder).fact()


# Joins


def cdc_last_update(spark: SparkSession, folder: str) -> DataFrame:
    """Order line update images equal to both maxima of their transaction."""
    return cdc.last_updates(read_changes(spark, folder, ORDER_ITEM))


def scd2_untouched(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions stored after the first batch that the second batch
    leaves as they are: closed rows and open rows of keys it does not touch."""
    star = _two_batches(spark, folder)
    if star.n_batches == 1:
        return scd.closed_versions(star.dimension("customer"))
    touched = cdc.route_by_operation(star.staged_batch("customer", 2), [2, 4])
    return scd.untouched_versions(star.dimension("customer", 1), touched.select("customer_id"), "customer_id")


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions open after the first batch and closed by the second,
    with their new end."""
    star = _two_batches(spark, folder)
    after = star.dimension("customer")
    if star.n_batches == 1:
        return scd.closed_versions(after)
    was_open = scd.current_versions(star.dimension("customer", 1)).select("dimkey")
    return scd.closed_versions(after).join(was_open, "dimkey", "left_semi")


def _lines(spark: SparkSession, folder: str) -> tuple[Star, DataFrame]:
    star = Star.from_folder(spark, folder)
    return star, order_lines(star.staged_batch("order", 1), star.staged_batch("order_item", 1))


def pit_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the customer version valid at the order's stamp."""
    star, lines = _lines(spark, folder)
    return point_in_time_merge(lines, star.dimension("customer"), "customer_id", "last_modified", {"customerkey": "dimkey"})


def date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the calendar key of the order's day."""
    star, lines = _lines(spark, folder)
    return join_calendar(lines, star.calendar(), "last_modified")


def pit_product(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the product version valid at the order's stamp and
    that version's supplier."""
    star, lines = _lines(spark, folder)
    return point_in_time_merge(
        lines, star.dimension("product"), "product_id", "last_modified",
        {"productkey": "dimkey", "version_supplier_id": "supplier_id"},
    )


def pit_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with the supplier named by the matched product version,
    valid at the same instant."""
    star = Star.from_folder(spark, folder)
    with_product = pit_product(spark, folder)
    return point_in_time_merge(
        with_product, star.dimension("supplier"), "version_supplier_id", "last_modified",
        {"supplierkey": "dimkey"}, dim_key="supplier_id",
    )


# Aggregations, sorts and sets


def max_key(spark: SparkSession, folder: str) -> DataFrame:
    """The largest surrogate key of each dimension (0 for an empty one)."""
    star = Star.from_folder(spark, folder)
    rows = [(s.name, largest_key(star.dimension(s.name), "dimkey")) for s in DIMENSIONS]
    return spark.createDataFrame(rows, "dimension string, max_key bigint")


def sort_by_lsn(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers with their position in log order."""
    staged = stage(read_changes(spark, folder, CUSTOMER), CUSTOMER)
    order = [F.col("start_lsn"), F.col("command_id"), F.col("operation"), F.col("customer_id")]
    return with_surrogate_key(staged, "position", order)


def sort_by_dimkey(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with its position in surrogate key order."""
    dim = Star.from_folder(spark, folder).dimension("customer")
    return with_surrogate_key(dim, "position", [F.col("dimkey")])


def cdc_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving update images of each transaction united with all other
    customer rows, exact duplicates removed."""
    changes = read_changes(spark, folder, CUSTOMER)
    _, others = cdc.split_updates(changes)
    return cdc.union_distinct(cdc.last_updates(changes), others.where(F.col("operation").isNotNull()))


def scd2_union(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after two batches: passed-through, closed and
    new versions united."""
    return _two_batches(spark, folder).dimension("customer")


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after two batches: the second batch's rows appended."""
    return _two_batches(spark, folder).fact()


# Scalar and generator functions


def _span(spark: SparkSession, folder: str) -> tuple[datetime.date, datetime.date] | None:
    row = _order_days(spark, folder).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return None if row["lo"] is None else (row["lo"], row["hi"])


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last business day of the orders."""
    span = _span(spark, folder)
    if span is None:
        return spine(spark, CALENDAR_START, CALENDAR_START).where(F.lit(False))
    return spine(spark, *span)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The fact's calendar over its fixed span, with the number of order
    changes stamped on each day. Stamps outside the span add no days."""
    stamped = read_changes(spark, folder, ORDER).select(D.event_date("last_modified").alias("date"))
    counts = stamped.groupBy("date").agg(F.count("*").alias("order_changes"))
    joined = date_dimension(spark).join(counts, "date", "left")
    return joined.withColumn("order_changes", F.coalesce("order_changes", F.lit(0)))


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", D.date_key("date").alias("dimkey"))


def week_label(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", D.week_label("date").alias("week"))


def month_year(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", F.month("date").alias("month"), F.year("date").alias("year"))


def quarter_label(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", D.quarter_label("date").alias("quarter"))


def day_name(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", D.day_name("date").alias("dayofweek"))


def is_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return _order_days(spark, folder).select("date", D.is_weekend("date").alias("isweekend"))


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each order change's stamp truncated to its day."""
    return read_changes(spark, folder, ORDER).select(
        "start_lsn", "seqval", "operation", "id", "last_modified", D.event_date("last_modified").alias("day")
    )


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order lines with quantity times the price charged."""
    staged = stage(read_changes(spark, folder, ORDER_ITEM), ORDER_ITEM)
    return staged.withColumn("amount", amount_of("quantity", "unit_price"))


def lsn_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer LSNs as '0x' and lowercase hex."""
    return read_changes(spark, folder, CUSTOMER).select("start_lsn").distinct().select(
        "start_lsn", lsn_text("start_lsn").alias("lsn_hex")
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products brought to the declared staged schema by name."""
    staged = stage(read_changes(spark, folder, PRODUCT), PRODUCT)
    return conform(staged.select(*reversed(staged.columns)), PRODUCT.staged_schema())

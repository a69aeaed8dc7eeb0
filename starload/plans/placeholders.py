"""Placeholder versions for references that no dimension version answers.

An order may name a customer that was never captured, or one whose first version
starts after the order. Its fact row then has no key, and inner joins lose it. A
placeholder version without attributes fills the time from the first such order to
the first real version, so every reference finds a row. When a real version arrives
in a later batch, the merge closes the placeholder like any other open row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import OPEN_END
from starload.functions.dates import ts_ntz
from starload.operators.keys import with_surrogate_key
from starload.operators.lookup import point_in_time
from starload.plans import load
from starload.plans.common import union_all
from starload.plans.sales import DIMENSIONS, FACT_SCHEMA, fact_rows, keyed_lines, order_lines as pair_lines, read_feeds
from starload.schema import conform
from starload.sources import tables
from starload.sources.storage import scratch_folder

SCHEMA = "entity string, id long, dimkey long, start_date timestamp_ntz, end_date timestamp_ntz, fact_rows long"


def unanswered(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per entity and id that some line refers to without a version valid at its
    time: the first such time and the number of lines."""
    ts = "last_modified"
    x = point_in_time(lines, dims["customer"], "customer_id", ts, {"customerkey": "dimkey"})
    x = point_in_time(x, dims["product"], "product_id", ts, {"productkey": "dimkey", "supplier_id": "supplier_id"})
    x = point_in_time(x, dims["supplier"], "supplier_id", ts, {"supplierkey": "dimkey"})
    references = F.array(
        *[
            F.struct(F.lit(s.name).alias("entity"), F.col(s.key).alias("id"), F.col(f"{s.name}key").alias("found"))
            for s in DIMENSIONS
        ]
    )
    rows = x.select(ts, F.inline(references)).where("id is not null and found is null")
    return rows.groupBy("entity", "id").agg(F.min(ts).alias("start_date"), F.count("*").alias("fact_rows"))


def lacks_key(fact: DataFrame) -> Column:
    """Fact rows without a customer, or with a line but no product or supplier."""
    line = fact.order_item_id.isNotNull() & (fact.productkey.isNull() | fact.supplierkey.isNull())
    return fact.customerkey.isNull() | line


def _fact_of(spark: SparkSession, root: str, batch_id: int, fmt: str) -> DataFrame:
    return load.stored_fact(spark, root, fmt).where(F.col("batch_id") == batch_id)


def _open_orders(spark: SparkSession, root: str, batch_id: int, fmt: str) -> tuple[DataFrame, DataFrame]:
    """The staged orders and lines of the orders that have fact rows without a key."""
    fact = _fact_of(spark, root, batch_id, fmt)
    ids = fact.where(lacks_key(fact)).select("order_id").distinct()
    staged = (load.staged_batch(spark, root, e, batch_id, fmt) for e in ("order", "order_item"))
    orders, items = (rows.join(ids, "order_id", "left_semi") for rows in staged)
    return orders, items


def placeholders(spark: SparkSession, root: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """The placeholder versions that a loaded batch needs, numbered above each
    dimension's keys in id order."""
    dims = {s.name: load.stored_dimension(spark, root, s.name, batch_id, fmt) for s in DIMENSIONS}
    path = scratch_folder(spark, "unanswered")
    found = unanswered(pair_lines(*_open_orders(spark, root, batch_id, fmt)), dims)
    tables.write_table(found, path)
    missing, parts = tables.table_scan(spark, path, schema=found.schema), []
    for spec in DIMENSIONS:
        first = dims[spec.name].groupBy(F.col(spec.key).alias("id")).agg(F.min("start_date").alias("first"))
        rows = missing.where(F.col("entity") == spec.name).join(first, "id", "left")
        rows = rows.withColumn("end_date", F.coalesce("first", ts_ntz(OPEN_END))).drop("first")
        parts.append(with_surrogate_key(rows, "dimkey", ["id"], load.read_mark(spark, root, batch_id, f"dim{spec.name}").max_key))
    return union_all(parts).select("entity", "id", "dimkey", "start_date", "end_date", "fact_rows")


def fill_keys(spark: SparkSession, root: str, batch_id: int, aside: str, fmt: str = "parquet") -> None:
    """Fill the null keys of a batch's stored fact rows from its stored dimensions.
    All else stays as it is.

    The rows are first written whole to ``aside``. The fact's mark is taken back
    while they are copied over the stored ones; after a stop, the next call copies
    them again.
    """
    task = "factorderitem"
    mark = spark.read.schema(load.MARK_SCHEMA).parquet(load.mark_path(root, batch_id, task)).first()
    if mark.rows_stored is None:
        raise FileNotFoundError(f"the fact of batch {batch_id} is not stored under {root}")
    if mark.finished:
        fact = _fact_of(spark, root, batch_id, fmt)
        missing = fact.where(lacks_key(fact))
        orders, items = _open_orders(spark, root, batch_id, fmt)
        before = fact.groupBy("order_id").agg((F.min("factkey") - 1).alias("_before"))
        dims = {s.name: load.stored_dimension(spark, root, s.name, batch_id, fmt) for s in DIMENSIONS}
        found = keyed_lines(orders, items, dims, load.stored_calendar(spark, root, fmt), before=before)
        found = fact_rows(found, batch_id).join(missing.select("factkey"), "factkey", "left_semi")
        tables.write_table(fact.where(~lacks_key(fact)).unionByName(conform(found, FACT_SCHEMA)), aside, fmt)
    stored = {name: mark[name] for name in ("rows_stored", "max_key", "late_lines", "ok")}
    load.write_mark(spark, root, batch_id, task, mark.run, False, **stored)
    tables.write_partition(tables.table_scan(spark, aside, fmt, FACT_SCHEMA), load.fact_path(root), fmt=fmt)
    load.write_mark(spark, root, batch_id, task, mark.run, True, **stored)


def add_placeholders(spark: SparkSession, root: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """Store a loaded batch's placeholders in its dimension snapshots, fill the null
    keys of its fact rows and return the placeholders.

    The list is written once, before anything else changes. After a stop, calling
    this again finishes the work; a further call adds nothing.
    """
    path = f"{root.rstrip('/')}/placeholders/batch={batch_id}"
    if not tables.is_complete(spark, path):
        tables.write_once(placeholders(spark, root, batch_id, fmt), path)
    added = tables.table_scan(spark, path, schema=SCHEMA)
    for spec in DIMENSIONS:
        schema, task = spec.dimension_schema(), f"dim{spec.name}"
        rows = added.where(F.col("entity") == spec.name).select(F.col("id").alias(spec.key), "dimkey", "start_date", "end_date")
        rows = rows.withColumns({name: F.lit(None) for name in spec.payload_names})

        def extend(dim: DataFrame, rows=conform(rows, schema)) -> DataFrame:
            return dim.unionByName(rows.join(dim.select("dimkey"), "dimkey", "left_anti"))

        stored, aside = tables.snapshot_path(root, f"dim_{spec.name}", batch_id), f"{path}-{spec.name}"
        tables.rewrite_table(spark, stored, aside, extend, schema, fmt)
        run = load.read_mark(spark, root, batch_id, task).run
        load.write_mark(spark, root, batch_id, task, run, True, **load.dimension_counts(spark, root, batch_id, spec.name, fmt))
    fill_keys(spark, root, batch_id, f"{path}-fact", fmt)
    return added


def placeholder_members(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load everything as one stored batch and give every order line a customer,
    product and supplier row to join: the placeholder versions added."""
    root = root or scratch_folder(spark, "placeholders")
    load.load_batch(spark, read_feeds(spark, folder), root, 1)
    return add_placeholders(spark, root, 1)

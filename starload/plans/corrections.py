"""The corrected order line fact: true to the source, not only to its inserts.

The insert-only fact keeps each line as it was first loaded. Here every batch also
applies late lines, updates and deletes to the rows already stored.

Rows are stored in buckets of neighbouring order ids. A batch finds the orders it
touches, computes them anew and writes the buckets they lie in to a folder of its
own; a small list says in which batch's folder each bucket is current. So no
stored file is ever changed: a batch reads the state before it, and rerunning it
writes the same rows again.

An order is touched if it or one of its lines changed, or if a new version of its
customer, of a line's product or of that product's supplier starts at or before
the order's time and so may replace the version found then.

Orders without lines and lines without orders are stored too. A line that comes
before its order waits there, and a deleted order leaves the stamp of its insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.constants import OP_DELETE, OP_INSERT
from starload.functions.money import line_amount
from starload.operators import cdc
from starload.operators.keys import with_surrogate_key
from starload.operators.lookup import point_in_time
from starload.plans import load
from starload.plans.common import at_once, union_all
from starload.plans.sales import DIMENSIONS, FACT_SCHEMA, MONEY, read_feeds, resolve_line_keys
from starload.schema import conform, empty
from starload.sources import tables
from starload.sources.storage import scratch_folder

TASK = "corrections"
ORDERS_PER_BUCKET = 1_000_000
HEADER = ["live", "order_number", "customer_id", "total_amount", "ts"]
LINE = ["order_item_id", "product_id", "unit_price", "quantity"]
KEYS = ["datekey", "customerkey", "productkey", "supplierkey"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("factkey", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("live", T.BooleanType()),  # null: no order known, false: deleted
        T.StructField("order_number", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_amount", MONEY),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        *[FACT_SCHEMA[k] for k in KEYS],
    ]
)


def _state_path(root: str) -> str:
    return f"{root.rstrip('/')}/fact_current"


def _bucket_list_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/fact_current_buckets/batch={batch_id}"


def _bucket_list(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """(bucket, written): the batch whose folder holds each bucket's current rows."""
    schema = "bucket long, written int"
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_bucket_list_path(root, batch_id))


def stored_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """All stored rows after a batch, with their bucket."""
    fields = [*STATE_SCHEMA.fields, T.StructField("written", T.IntegerType()), T.StructField("bucket", T.LongType())]
    if batch_id == 0:
        return empty(spark, T.StructType(fields)).drop("written")
    if load.read_mark(spark, root, batch_id, TASK) is None:
        raise FileNotFoundError(f"the corrected fact has no state after batch {batch_id} under {root}")
    rows = spark.read.schema(T.StructType(fields)).parquet(_state_path(root))
    current = F.broadcast(_bucket_list(spark, root, batch_id))  # one row for each million orders
    return rows.join(current, ["bucket", "written"]).drop("written")


def corrected_fact(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The fact after a batch: one row per line of an existing order, and one for
    each existing order without lines."""
    rows = stored_state(spark, root, batch_id).where("live")
    rows = rows.withColumn("amount", line_amount("quantity", "unit_price"))
    return conform(rows, T.StructType([f for f in FACT_SCHEMA.fields if f.name != "batch_id"]))


def _moved_versions(spark: SparkSession, root: str, batch_id: int, state: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stored orders whose time lies in an interval that the batch's new
    dimension versions changed."""
    starts = {}
    for spec in DIMENSIONS:
        before = load.read_mark(spark, root, batch_id - 1, f"dim{spec.name}").max_key
        new = dims[spec.name].where(F.col("dimkey") > before)
        starts[spec.name] = new.groupBy(F.col(spec.key).alias("changed")).agg(F.min("start_date").alias("since"))
    supplied = dims["product"].join(starts["supplier"], F.col("supplier_id") == F.col("changed")).select(F.col("dimkey").alias("changed"), "since")
    rows = state.where("live").select("order_id", "ts", "customer_id", "product_id", "productkey")
    return union_all(
        rows.join(since, (F.col(key) == F.col("changed")) & (F.col("ts") >= F.col("since"))).select("order_id")
        for key, since in (("customer_id", starts["customer"]), ("product_id", starts["product"]), ("productkey", supplied))
    )


def _stored(rows: DataFrame, root: str, table: str, batch_id: int) -> DataFrame:
    """``rows`` written under ``root``, so that later steps read them and do not
    compute them anew."""
    path = f"{root.rstrip('/')}/{table}/batch={batch_id}"
    tables.write_table(rows, path)
    return tables.table_scan(rows.sparkSession, path, schema=rows.schema)


def _last_changes(changes: dict[str, DataFrame], root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The last image of every line and order that the batch changed. ``new`` is
    the order's header after it, ``new_ts`` the stamp of its last insert."""
    header = ["order_number", "customer_id", "total_amount"]
    insert = F.when(F.col("operation") == OP_INSERT, F.struct(*cdc.LOG_ORDER, "last_modified"))
    orders = cdc.last_images(changes["order"], header, {"insert": F.max(insert)}).select(
        F.col("id").alias("order_id"),
        F.struct((F.col("operation") != OP_DELETE).alias("live"), *header).alias("new"),
        F.col("insert").isNotNull().alias("inserted"),
        F.col("insert.last_modified").alias("new_ts"),
    )
    lines = cdc.last_images(changes["order_item"], ["order_id", *LINE[1:]]).select(F.col("id").alias("order_item_id"), "operation", "order_id", *LINE[1:])
    return tuple(at_once([partial(_stored, lines, root, "fact_line_changes", batch_id), partial(_stored, orders, root, "fact_order_changes", batch_id)]))


def correct_batch(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    batch_id: int,
    cuts: Sequence = (),
    orders_per_bucket: int = ORDERS_PER_BUCKET,
) -> None:
    """Apply one batch's order and line changes to the stored fact. The batch's
    dimensions must be stored."""
    lo, hi = load.batch_range(cuts, batch_id)
    changes = {name: feeds[name].where(cdc.lsn_range(lo, hi)) for name in ("order", "order_item")}
    dims = {s.name: load.stored_dimension(spark, root, s.name, batch_id) for s in DIMENSIONS}
    previous = stored_state(spark, root, batch_id - 1)
    offset = load.read_mark(spark, root, batch_id - 1, TASK).max_key if batch_id > 1 else 0
    load.write_mark(spark, root, batch_id, TASK, 1, finished=False)

    lines, orders = _last_changes(changes, root, batch_id)
    touched = [orders.select("order_id"), lines.select("order_id")]
    if batch_id > 1:
        touched.append(previous.join(lines.select("order_item_id"), "order_item_id", "left_semi").select("order_id"))
        touched.append(_moved_versions(spark, root, batch_id, previous, dims))
    ids = _stored(union_all(touched).where("order_id is not null").distinct(), root, "fact_touched_orders", batch_id)
    old = previous
    if batch_id > 1:
        old = _stored(previous.join(ids, "order_id", "left_semi"), root, "fact_replaced_rows", batch_id)

    # What belongs to an order is found before its lines join it. A row's key stays
    # with its line, and that of an order without lines with the order.
    own_key = F.max(F.when(F.col("live") & F.col("order_item_id").isNull(), F.col("factkey"))).alias("own_key")
    known = old.where("live is not null").groupBy("order_id").agg(F.max(F.struct(*HEADER)).alias("old"), own_key)
    headers = known.join(orders, "order_id", "full").select(
        "order_id",
        *[F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col("old")[c]).alias(c) for c in HEADER[:-1]],
        F.when(F.col("inserted"), F.col("new_ts")).otherwise(F.col("old.ts")).alias("ts"),
        "own_key",
    )
    headers = point_in_time(headers, dims["customer"], "customer_id", "ts", {"customerkey": "dimkey"})

    stored_lines = old.where("order_item_id is not null").withColumn("line_key", F.when(F.col("live"), F.col("factkey")))
    kept = stored_lines.join(lines.select("order_item_id"), "order_item_id", "left_anti")
    keys = stored_lines.select("order_id", "order_item_id", "line_key")
    changed = lines.where((F.col("operation") != OP_DELETE) & F.col("order_id").isNotNull()).join(keys, ["order_id", "order_item_id"], "left")
    now = kept.select("order_id", *LINE, "line_key").unionByName(changed.select("order_id", *LINE, "line_key"))
    rows = headers.join(now, "order_id", "full")
    rows = resolve_line_keys(rows, dims["product"], dims["supplier"], load.stored_calendar(spark, root), ts="ts")

    # New rows come first, so that their places are their keys.
    key = F.when(F.col("live"), F.when(F.col("order_item_id").isNull(), F.col("own_key")).otherwise(F.col("line_key")))
    rows = rows.withColumn("factkey", key).withColumn("is_new", F.coalesce("live", F.lit(False)) & F.col("factkey").isNull())
    order = [F.col("is_new").desc(), "order_id", F.col("order_item_id").asc_nulls_first()]
    placed = with_surrogate_key(rows.select("is_new", *STATE_SCHEMA.names), "place", order, offset)
    computed = placed.withColumn("factkey", F.when(F.col("is_new"), F.col("place")).otherwise(F.col("factkey")))

    bucket = F.floor(F.col("order_id") / orders_per_bucket).cast("long").alias("bucket")
    buckets = ids.select(bucket).distinct()  # the list stays small, see stored_state
    written = conform(computed, STATE_SCHEMA).select("*", bucket)  # stored in order, so a task has few buckets
    if batch_id > 1:
        carried = previous.join(F.broadcast(buckets), "bucket", "left_semi").join(ids, "order_id", "left_anti")
        written = written.unionByName(carried.select(*written.columns).hint("rebalance", "bucket"))
    tables.write_table(written, f"{_state_path(root)}/written={batch_id}", partition_col="bucket")
    others = _bucket_list(spark, root, batch_id - 1).join(buckets, "bucket", "left_anti")
    listed = others.unionByName(buckets.select("bucket", F.lit(batch_id).alias("written")))
    tables.write_table(listed.coalesce(1), _bucket_list_path(root, batch_id))
    load.write_mark(spark, root, batch_id, TASK, 1, finished=True, max_key=offset + placed.where("is_new").count())


def fact_corrected(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The order line fact after two batches, the second correcting what the
    first stored: late lines, updates and deletes are applied, and rows keep
    their keys."""
    root, feeds = root or scratch_folder(spark, "corrected"), read_feeds(spark, folder)
    cuts = load.median_cuts(spark, folder) or (b"",)
    for batch in (1, 2):
        load.run_tasks(spark, feeds, root, batch, cuts, only=[t for t in load.TASKS if t != "factorderitem"])
        correct_batch(spark, feeds, root, batch, cuts)
    return corrected_fact(spark, root, 2)

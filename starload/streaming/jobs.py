"""Structured Streaming versions of staging, the order replica, the customer
dimension, the fact and hourly change counts.

Change rows may arrive in any split into micro-batches and in any order, so
the result of a change depends on its log position, never on its arrival.
Plain Parquet has no ``MERGE``, so each micro-batch is landed idempotently:
the rows of epoch ``e`` go to partition ``epoch=e`` with dynamic partition
overwrite, and a replayed epoch after a restart replaces its own partition
instead of adding to it. Current tables are then derived from the landed rows
with the same aggregation-based operators the batch jobs use, which are
insensitive to arrival order and to repeated copies.

Streams run with ``trigger(availableNow=True)`` against a checkpoint folder,
so a restart continues after the last committed epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import OP_AFTER, OP_DELETE, OP_INSERT, OPEN_END
from starload.operators import cdc
from starload.operators.calendar import date_dimension
from starload.operators.keys import with_surrogate_key
from starload.operators.scd import _chain, build_dimension
from starload.plans.replica import replica_rows
from starload.plans.sales import (
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    ORDER_ITEM,
    EntitySpec,
    fact_rows,
    keyed_lines,
    stored_inserts,
)
from starload.schema import conform
from starload.sources import tables
from starload.sources.storage import scratch_folder


def read_change_stream(spark: SparkSession, path: str, spec: EntitySpec, max_files: int | None = None) -> DataFrame:
    """A change table read as a stream with its declared schema.

    ``path`` is a folder of Parquet files, or a single Parquet file, which is
    then streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(spec.change_schema()).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_dir(spark, path):
        return reader.load(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(parent or ".")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available in micro-batches, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land(df: DataFrame, path: str, epoch: int) -> None:
    """Write a micro-batch's rows as partition ``epoch``, replacing a previous
    attempt of the same epoch."""
    tables.write_partition(df.withColumn("epoch", F.lit(epoch).cast("long")), path, "epoch")


def landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """All landed rows, without the epoch column."""
    return tables.table_or_empty(spark, path, schema)


# Staging


def stage_stream(
    spark: SparkSession, source: str, spec: EntitySpec, root: str, max_files: int | None = None
) -> None:
    """Land a change stream: invalid rows to quarantine, valid inserts,
    deletes and after images (deduplicated within the micro-batch) to the
    accepted log. Before images are never staged."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        land(cdc.quarantine(batch), f"{root}/quarantine/{spec.name}", epoch)
        accepted = batch.where(cdc.is_valid() & F.col("operation").isin(OP_INSERT, OP_DELETE, OP_AFTER)).distinct()
        land(accepted, f"{root}/accepted/{spec.name}", epoch)

    stream = read_change_stream(spark, source, spec, max_files)
    run_to_end(stream, on_batch, f"{root}/checkpoints/stage_{spec.name}", f"stage_{spec.name}_{id(root)}")


def staged_from_log(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """The staged batch of everything landed so far: compaction over the
    accepted log. Copies that landed in different epochs count once, and an
    after image superseded by a later-arriving larger command drops out."""
    log = landed(spark, f"{root}/accepted/{spec.name}", spec.change_schema())
    return cdc.compact_changes(log, spec)


def stream_stage_customer(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stage customer changes continuously; returns the staged table after
    everything available has been processed."""
    root = root or scratch_folder(spark, "stream-stage")
    stage_stream(spark, f"{folder.rstrip('/')}/{CUSTOMER.table}.parquet", CUSTOMER, root, max_files)
    return staged_from_log(spark, root, CUSTOMER)


# Replica


def replica_stream(spark: SparkSession, source: str, spec: EntitySpec, root: str, max_files: int | None = None) -> None:
    """Merge each micro-batch into a stored copy keyed by id.

    The stored copy keeps, per id, the last image seen in log order together
    with its log position and operation, deletes included, so an older
    change arriving after a newer one loses. Each epoch writes a new snapshot
    from the previous one; a replayed epoch rewrites its own snapshot.
    """
    state_schema = replica_rows(spark.createDataFrame([], spec.change_schema()), spec).schema

    def on_batch(batch: DataFrame, epoch: int) -> None:
        previous = _latest_snapshot(spark, f"{root}/replica/{spec.name}", epoch, state_schema)
        rows = replica_rows(batch, spec)
        both = previous.unionByName(rows)
        position = F.struct("last_lsn", "_seqval", "_operation")
        best = both.groupBy(spec.key).agg(F.max(F.struct(position.alias("_pos"), *[c for c in both.columns if c != spec.key])).alias("_b"))
        merged = best.select(spec.key, *[F.col("_b")[c].alias(c) for c in both.columns if c != spec.key])
        tables.write_table(merged, f"{root}/replica/{spec.name}/epoch={epoch}")

    stream = read_change_stream(spark, source, spec, max_files)
    run_to_end(stream, on_batch, f"{root}/checkpoints/replica_{spec.name}", f"replica_{spec.name}_{id(root)}")


def _epochs(spark: SparkSession, path: str) -> list[int]:
    if not tables.exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = []
    for status in p.getFileSystem(conf).listStatus(p):
        name = status.getPath().getName()
        if name.startswith("epoch=") and tables.exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_snapshot(spark: SparkSession, path: str, before_epoch: int | None, schema) -> DataFrame:
    epochs = [e for e in _epochs(spark, path) if before_epoch is None or e < before_epoch]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/epoch={epochs[-1]}")


def replica_from_state(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    state_schema = replica_rows(spark.createDataFrame([], spec.change_schema()), spec).schema
    state = _latest_snapshot(spark, f"{root}/replica/{spec.name}", None, state_schema)
    return conform(state.where(F.col("_operation") != OP_DELETE), spec.replica_schema())


def stream_replica_order(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the order replica current from the order change stream."""
    root = root or scratch_folder(spark, "stream-replica")
    replica_stream(spark, f"{folder.rstrip('/')}/{ORDER.table}.parquet", ORDER, root, max_files)
    return replica_from_state(spark, root, ORDER)


# Customer dimension


def _version_id(spec: EntitySpec) -> list[str]:
    return ["start_lsn", spec.key, "operation", "command_id"]


def dimension_stream(spark: SparkSession, source: str, spec: EntitySpec, root: str, max_files: int | None = None) -> None:
    """Land a change stream and give each new version a key at arrival.

    Keys come from the key log: a version (start_lsn, key, operation,
    command_id) not keyed in an earlier epoch is numbered above the largest
    earlier key, in log order within the epoch. Assigned keys never change;
    a replayed epoch recomputes exactly its own keys.
    """
    key_schema = "start_lsn binary, {k} bigint, operation int, command_id int, dimkey bigint, epoch bigint".format(k=spec.key)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        land(cdc.quarantine(batch), f"{root}/quarantine/{spec.name}", epoch)
        accepted = batch.where(cdc.is_valid() & F.col("operation").isin(OP_INSERT, OP_DELETE, OP_AFTER)).distinct()
        land(accepted, f"{root}/accepted/{spec.name}", epoch)
        keys_path = f"{root}/keys/{spec.name}"
        earlier = tables.table_or_empty(spark, keys_path, spark.createDataFrame([], key_schema).schema).where(
            F.col("epoch") < epoch
        )
        offset = int(earlier.agg(F.coalesce(F.max("dimkey"), F.lit(0))).first()[0])
        versions = (
            accepted.where(F.col("operation").isin(OP_INSERT, OP_AFTER))
            .select(F.col("start_lsn"), F.col("id").alias(spec.key), "operation", "command_id")
            .distinct()
            .join(earlier.select(*_version_id(spec)), _version_id(spec), "left_anti")
        )
        keyed = with_surrogate_key(
            versions, "dimkey", [F.col("operation"), F.col("start_lsn"), F.col("command_id"), F.col(spec.key)], offset
        )
        land(keyed.select(*_version_id(spec), "dimkey"), keys_path, epoch)

    stream = read_change_stream(spark, source, spec, max_files)
    run_to_end(stream, on_batch, f"{root}/checkpoints/dim_{spec.name}", f"dim_{spec.name}_{id(root)}")


def dimension_from_log(spark: SparkSession, root: str, spec: EntitySpec) -> DataFrame:
    """The type 2 dimension of everything landed: staged versions chained in
    log order, each carrying the key it was given on arrival."""
    staged = staged_from_log(spark, root, spec).where(F.col("operation").isin(OP_INSERT, OP_AFTER))
    key_schema = f"start_lsn binary, {spec.key} bigint, operation int, command_id int, dimkey bigint, epoch bigint"
    keys = tables.table_or_empty(spark, f"{root}/keys/{spec.name}", spark.createDataFrame([], key_schema).schema)
    keyed = staged.join(keys.drop("epoch"), _version_id(spec))
    rows = keyed.withColumn("_seq", F.lit(1)).withColumn("_ts", F.col("last_modified"))
    return conform(_chain(rows, spec, OPEN_END), spec.dimension_schema())


def stream_dim_customer(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Maintain the customer dimension from the customer change stream."""
    root = root or scratch_folder(spark, "stream-dim")
    dimension_stream(spark, f"{folder.rstrip('/')}/{CUSTOMER.table}.parquet", CUSTOMER, root, max_files)
    return dimension_from_log(spark, root, CUSTOMER)


# Fact


def stream_fact_order_item(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Build the order line fact from the five change streams.

    All five streams are landed as they arrive. The fact pairs every landed
    order insert with every landed line insert of its order, so a line that
    arrives before or long after its order still joins it. Keys resolve
    against dimensions built from everything landed and numbered in log
    order, so they do not depend on arrival order.
    """
    root = root or scratch_folder(spark, "stream-fact")
    for spec in (*DIMENSIONS, ORDER, ORDER_ITEM):
        stage_stream(spark, f"{folder.rstrip('/')}/{spec.table}.parquet", spec, root, max_files)
    dims = {s.name: build_dimension(staged_from_log(spark, root, s), s) for s in DIMENSIONS}
    orders, items = (stored_inserts(staged_from_log(spark, root, s), s) for s in (ORDER, ORDER_ITEM))
    keyed = fact_rows(keyed_lines(orders, items, dims, date_dimension(spark)), 1)
    return keyed.select(
        "factkey", "order_id", "order_item_id", "order_number", "unit_price", "quantity", "amount",
        "total_amount", "datekey", "customerkey", "productkey", "supplierkey",
    )


# Hourly counts


def stream_change_counts_hourly(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly counts of order line changes by business time and operation.

    Copies are removed with streaming deduplication on the row identity
    (start_lsn, seqval, operation), then counted per one-hour window. There is
    no watermark, so a row arriving any time later still counts. Each epoch
    lands the windows it updated; counts only grow, so the current count of
    a window is the largest landed.
    """
    root = root or scratch_folder(spark, "stream-hourly")
    source = f"{folder.rstrip('/')}/{ORDER_ITEM.table}.parquet"
    stream = read_change_stream(spark, source, ORDER_ITEM, max_files).where(F.col("last_modified").isNotNull())
    counts = (
        stream.dropDuplicates(["start_lsn", "seqval", "operation"])
        .groupBy(F.window("last_modified", "1 hour").alias("w"), "operation")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "operation",
            F.col("n_rows").cast("long").alias("n_rows"),
        )
    )
    path = f"{root}/hourly"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        land(batch, path, epoch)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{root}/checkpoints/hourly")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, operation int, n_rows bigint, epoch bigint"
    out = tables.table_or_empty(spark, path, spark.createDataFrame([], schema).schema)
    return out.groupBy("window_start", "window_end", "operation").agg(F.max("n_rows").alias("n_rows"))

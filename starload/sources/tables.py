"""Stored tables: snapshot folders, a batch-partitioned fact, write-once
tables and acknowledgement lists.

Plain Parquet cannot overwrite a table it is reading, so every job reads
state N-1 and writes state N to its own folder. Dimensions keep one snapshot
folder per batch; the fact keeps one ``batch_id`` partition per batch and a
rerun replaces only that partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.schema import conform, empty


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None) -> DataFrame:
    """Load a stored table by path."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (not the driver's
    local disk)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The stored table at ``path``, or an empty frame of ``schema`` if the
    path does not exist. A table that is there but cannot be read is an error."""
    if not exists(spark, path):
        return empty(spark, schema)
    return conform(spark.read.format(fmt).schema(schema).load(path), schema)


# Formats whose writers mark a finished folder; others keep a log of their own.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


# Stored tables are written once and read a few times: smaller files pay off.
COMPRESSION = {"parquet": {"compression": "zstd"}}


def is_complete(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether the last write to ``path`` was committed."""
    return exists(spark, f"{path}/_SUCCESS" if fmt in FILE_FORMATS else path)


def snapshot_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/snapshot={batch_id}"


def write_snapshot(df: DataFrame, root: str, table: str, batch_id: int, sort_by=None, fmt: str = "parquet") -> str:
    """Write batch ``batch_id``'s state of ``table`` to its own folder,
    replacing a previous attempt of the same batch."""
    path = snapshot_path(root, table, batch_id)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").format(fmt).options(**COMPRESSION.get(fmt, {})).save(path)
    return path


def read_snapshot(spark: SparkSession, root: str, table: str, batch_id: int, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Batch ``batch_id``'s state of ``table``; batch 0 is the empty table.
    A missing or half-written later snapshot is an error: only the first batch
    may start from nothing."""
    if batch_id <= 0:
        return empty(spark, schema)
    path = snapshot_path(root, table, batch_id)
    if not is_complete(spark, path, fmt):
        raise FileNotFoundError(f"{table} has no complete snapshot for batch {batch_id} under {root}")
    return conform(table_scan(spark, path, fmt, schema), schema)


def write_partition(df: DataFrame, path: str, partition_col: str = "batch_id", fmt: str = "parquet") -> None:
    """Write ``df``'s partitions of ``partition_col`` into the table at
    ``path``, replacing only those partitions (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .options(**COMPRESSION.get(fmt, {}))
        .save(path)
    )


def write_once(df: DataFrame, path: str, partition_col: str | None = None, fmt: str = "parquet") -> None:
    """Write a table only if it does not exist yet, e.g. the calendar. What a
    stopped write left behind is replaced."""
    if is_complete(df.sparkSession, path, fmt):
        return
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).options(**COMPRESSION.get(fmt, {}))
    if partition_col:
        w = w.partitionBy(partition_col)
    w.save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_col: str | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (staging batches,
    quarantine, acknowledgement lists)."""
    w = df.write.mode("overwrite").format(fmt).options(**COMPRESSION.get(fmt, {}))
    if partition_col:
        w = w.partitionBy(partition_col)
    w.save(path)


def rewrite_table(
    spark: SparkSession,
    path: str,
    aside: str,
    change: Callable[[DataFrame], DataFrame],
    schema: T.StructType,
    fmt: str = "parquet",
) -> None:
    """Replace the stored table at ``path`` by ``change`` of itself.

    The new rows are first written whole to ``aside`` and then copied over the
    table. A small mark says that the copying has begun: after a stop, the next
    call restores the table from ``aside`` before it applies ``change``, which
    must therefore give the same rows when applied twice. ``aside`` stays and
    holds what the table holds.
    """
    mark = f"{aside}-copying"

    def copy_back() -> None:
        write_table(spark.createDataFrame([(True,)], "copying boolean").coalesce(1), mark)
        write_table(table_scan(spark, aside, fmt, schema), path, fmt)
        write_table(spark.createDataFrame([(False,)], "copying boolean").coalesce(1), mark)

    if is_complete(spark, mark) and table_scan(spark, mark, schema="copying boolean").first().copying:
        copy_back()
    if not is_complete(spark, path, fmt):
        raise FileNotFoundError(f"there is no complete table at {path}")
    write_table(change(table_scan(spark, path, fmt, schema)), aside, fmt)
    copy_back()

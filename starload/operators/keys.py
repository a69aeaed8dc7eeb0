"""Dense, repeatable surrogate keys.

A global ``row_number`` would move every row into one task. Instead rows are
range-partitioned on a total order and sorted within partitions; the result,
with each row's partition and position, is written as a table under the
checkpoint folder, because range bounds are sampled and must not change
between the count and the numbering; each row's key is then the row count of
all earlier partitions plus its position in its own partition. The table of
partition offsets has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.sources.storage import require_checkpoint_dir, scratch_folder


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key``, 0 for an empty table."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).first()[0])


def _stored_ranges(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """The rows in ranges of ``order``, stored with each row's range and position."""
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    path = scratch_folder(spark, "keys")
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_sk_part", part)
        .withColumn("_sk_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _range_starts(ranged: DataFrame, size: Column) -> DataFrame:
    """Per range, the total ``size`` of all earlier ones; broadcast, as it has one
    row for each partition."""
    sizes = ranged.groupBy("_sk_part").agg(F.sum(size).alias("_sk_n"))
    earlier = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select("_sk_part", F.coalesce(F.sum("_sk_n").over(earlier), F.lit(0)).alias("_sk_start")))


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows offset + 1, offset + 2, ... in ``order_by`` order.

    ``order_by`` should be a total order over the rows; ties are numbered in
    an unspecified but fixed order. The returned frame is backed by a table
    written under the checkpoint folder, so reading it again gives the same
    keys.
    """
    ranged = _stored_ranges(df, [F.col(c) if isinstance(c, str) else c for c in order_by], num_partitions)
    keyed = ranged.join(_range_starts(ranged, F.lit(1)), "_sk_part")
    key = (F.lit(offset).cast("long") + F.col("_sk_start") + F.col("_sk_pos") + F.lit(1)).alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])


def with_rows_before(groups: DataFrame, name: str, group: str, size: str, offset: int = 0) -> DataFrame:
    """Per group, ``offset`` plus the ``size`` of all groups before it in ``group`` order.

    Rows that stand together by group get dense keys from this start and their
    place in the group, so only one small row per group is sorted and stored,
    not the rows themselves. ``groups`` has one row per group.
    """
    ranged = _stored_ranges(groups.select(group, size), [F.col(group)], None)
    before = Window.partitionBy("_sk_part").orderBy("_sk_pos").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(size).over(before), F.lit(0))
    keyed = ranged.withColumn("_sk_inside", inside).join(_range_starts(ranged, F.col(size)), "_sk_part")
    return keyed.select(group, (F.lit(offset).cast("long") + F.col("_sk_start") + F.col("_sk_inside")).alias(name))

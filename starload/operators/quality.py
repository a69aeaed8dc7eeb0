"""Data-quality checks over staged batches and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.constants import OP_AFTER, OP_DELETE, OP_INSERT, OPEN_END
from starload.functions.lsn import lsn_hex
from starload.functions.dates import day_or_first, ts_ntz
from starload.operators.ranking import previous_in_order


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def batch_counts(staged: DataFrame, invalid: DataFrame, entity: str) -> DataFrame:
    """One row: staged, inserts, updates and deletes of a staged batch, and the
    number of quarantined change rows (each copy counted)."""
    op = F.col("operation")
    counts = staged.agg(
        F.count(F.lit(1)).alias("staged"),
        count_if(op == OP_INSERT).alias("inserts"),
        count_if(op == OP_AFTER).alias("updates"),
        count_if(op == OP_DELETE).alias("deletes"),
    ).withColumn("entity", F.lit(entity))
    bad = invalid.agg(F.count(F.lit(1)).alias("quarantined")).withColumn("entity", F.lit(entity))
    return counts.join(bad, "entity").select(
        "entity",
        *[F.col(c).cast("long").alias(c) for c in ("staged", "inserts", "updates", "deletes", "quarantined")],
    )


def preview(staged: DataFrame, key: str, entity: str, n: int = 2) -> DataFrame:
    """The first ``n`` staged rows in log order, (start_lsn, command_id,
    operation, key), with their position. Spark plans this as a per-partition
    top-n followed by one small merge."""
    order = [F.col("start_lsn"), F.col("command_id"), F.col("operation"), F.col(key)]
    first = staged.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.select(
        F.lit(entity).alias("entity"),
        F.row_number().over(w).cast("int").alias("position"),
        lsn_hex("start_lsn").alias("lsn_hex"),
        "command_id",
        "operation",
        F.col(key).alias("id"),
        "last_modified",
    )


def scd2_integrity(dim: DataFrame, key: str, name: str, open_end=OPEN_END) -> DataFrame:
    """One row of laws a type 2 dimension must keep.

    n_rows, natural_keys, open_rows, empty_intervals; then three counts that
    are 0 for a correct dimension: duplicate_dimkeys, bad_open_keys (keys
    without exactly one open row) and gaps_or_overlaps (adjacent versions, in
    (start_date, dimkey) order per key, where one's end is not the next's
    start).
    """
    is_open = F.col("end_date") == ts_ntz(open_end)
    basic = dim.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(key).alias("natural_keys"),
        count_if(is_open).alias("open_rows"),
        count_if(F.col("start_date") == F.col("end_date")).alias("empty_intervals"),
        F.countDistinct("dimkey").alias("_distinct_dimkeys"),
    )
    per_key = dim.groupBy(key).agg(count_if(is_open).alias("_open"))
    bad_open = per_key.agg(count_if(F.col("_open") != 1).alias("bad_open_keys"))
    ordered = previous_in_order(dim, [key], ["start_date", "dimkey"], ["end_date"], day_or_first(F.col("start_date")), "_prev_")
    gaps = ordered.agg(
        count_if(F.col("has_previous") & ~F.col("_prev_end_date").eqNullSafe(F.col("start_date"))).alias("gaps_or_overlaps")
    )
    row = basic.withColumn("_j", F.lit(1)).join(bad_open.withColumn("_j", F.lit(1)), "_j").join(
        gaps.withColumn("_j", F.lit(1)), "_j"
    )
    return row.select(
        F.lit(name).alias("dimension"),
        F.col("n_rows").cast("long"),
        F.col("natural_keys").cast("long"),
        F.col("open_rows").cast("long"),
        F.col("empty_intervals").cast("long"),
        (F.col("n_rows") - F.col("_distinct_dimkeys")).cast("long").alias("duplicate_dimkeys"),
        F.col("bad_open_keys").cast("long"),
        F.col("gaps_or_overlaps").cast("long"),
    )

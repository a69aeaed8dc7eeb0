"""Streaming jobs over change tables split into shuffled files: the final
state equals the batch result whatever the split, order or restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starload.plans import dimensions, replica, staging
from starload.plans.sales import CUSTOMER, ORDER, ORDER_ITEM, read_changes
from starload.streaming import jobs


def split_files(spark, folder: str, spec, parts: int, seed: int) -> str:
    """Write a change table as ``parts`` files in random row order, each copy
    of a repeated row free to land in any file."""
    out = tempfile.mkdtemp(prefix=f"split-{spec.name}-")
    rows = read_changes(spark, folder, spec).withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    rows.repartition(parts).write.mode("overwrite").parquet(f"{out}/{spec.table}.parquet")
    return out


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return {s.name: split_files(spark, sf0001, s, 4, 11) for s in (CUSTOMER, ORDER, ORDER_ITEM)}


def test_stream_staging_equals_batch(spark, sf0001, split):
    root = tempfile.mkdtemp(prefix="stream-stage-")
    got = jobs.stream_stage_customer(spark, split["customer"], root=root, max_files=1)
    assert same(got, staging.stage_customer(spark, sf0001))


def test_stream_replica_equals_batch(spark, sf0001, split):
    root = tempfile.mkdtemp(prefix="stream-replica-")
    got = jobs.stream_replica_order(spark, split["order"], root=root, max_files=1)
    assert same(got, replica.replica_order(spark, sf0001))


def test_stream_dimension_equals_batch_but_keys(spark, sf0001, split):
    root = tempfile.mkdtemp(prefix="stream-dim-")
    got = jobs.stream_dim_customer(spark, split["customer"], root=root, max_files=1)
    want = dimensions.dim_customer(spark, sf0001)
    assert same(got.drop("dimkey"), want.drop("dimkey"))
    keys = [r.dimkey for r in got.collect()]
    assert len(keys) == len(set(keys)) and min(keys) > 0


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-restart-src-")
    root = tempfile.mkdtemp(prefix="stream-restart-")
    rows = read_changes(spark, sf0001, CUSTOMER).withColumn("_r", F.rand(5))
    rows.where("_r < 0.5").drop("_r").repartition(2).write.parquet(f"{src}/part1")
    rows.where("_r >= 0.5").drop("_r").repartition(2).write.parquet(f"{src}/part2")
    folder = f"{src}/all"
    table = f"{folder}/{CUSTOMER.table}.parquet"
    spark.read.parquet(f"{src}/part1").write.parquet(table)
    first = jobs.stream_stage_customer(spark, folder, root=root, max_files=1)
    assert first.count() > 0
    spark.read.parquet(f"{src}/part2").write.mode("append").parquet(table)
    got = jobs.stream_stage_customer(spark, folder, root=root, max_files=1)
    assert same(got, staging.stage_customer(spark, sf0001))


def test_hourly_counts_equal_batch(spark, sf0001, split):
    root = tempfile.mkdtemp(prefix="stream-hourly-")
    got = jobs.stream_change_counts_hourly(spark, split["order_item"], root=root, max_files=1)
    rows = read_changes(spark, sf0001, ORDER_ITEM).where(F.col("last_modified").isNotNull()).distinct()
    want = rows.groupBy(F.window("last_modified", "1 hour").alias("w"), "operation").agg(F.count(F.lit(1)).alias("n_rows"))
    want = want.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "operation", "n_rows")
    assert same(got, want)

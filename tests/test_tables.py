"""Stored tables are read only when complete, and never taken for empty."""

import pytest
from pyspark.sql import types as T

from starload.sources import tables

SCHEMA = T.StructType([T.StructField("k", T.LongType())])


def test_only_a_missing_table_is_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    assert tables.table_or_empty(spark, path, SCHEMA).count() == 0
    spark.range(5).toDF("k").write.parquet(path)
    assert tables.table_or_empty(spark, path, SCHEMA).count() == 5
    with pytest.raises(Exception, match="(?i)no_such_format"):
        tables.table_or_empty(spark, path, SCHEMA, fmt="no_such_format").count()


def test_half_written_snapshot_is_refused(spark, tmp_path):
    path = tables.write_snapshot(spark.range(3).toDF("k"), str(tmp_path), "dim", 1)
    assert tables.read_snapshot(spark, str(tmp_path), "dim", 1, SCHEMA).count() == 3
    (tmp_path / path.removeprefix(f"{tmp_path}/") / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        tables.read_snapshot(spark, str(tmp_path), "dim", 1, SCHEMA)


def test_write_once_replaces_a_half_written_table(spark, tmp_path):
    path = tmp_path / "calendar"
    path.mkdir()  # what a stop before the first file leaves
    tables.write_once(spark.range(4).toDF("k"), str(path))
    tables.write_once(spark.range(9).toDF("k"), str(path))
    assert spark.read.parquet(str(path)).count() == 4

"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.retainedJobs", "50")
        .config("spark.ui.retainedStages", "50")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def normalise(value):
    """A comparable, hashable form of a cell from Spark or DuckDB."""
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, decimal.Decimal):
        return ("n", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, bool):
        return ("t", value)
    if isinstance(value, int):
        return ("n", decimal.Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 9))
    if isinstance(value, datetime.datetime):
        return ("d", value.replace(tzinfo=None))
    if value is None:
        return ("0", None)
    return ("s", value)


def rows_of(records, columns=None):
    out = []
    for r in records:
        values = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(normalise(v) for v in values))
    return sorted(out, key=repr)


def duck_rows(folder: str, sql: str, columns=None):
    import duckdb

    con = duckdb.connect()
    for name in ("cdc_customer", "cdc_supplier", "cdc_product", "cdc_order", "cdc_order_item"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    records = rel.fetchall()
    con.close()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        records = [tuple(r[i] for i in idx) for r in records]
    return rows_of(records), names

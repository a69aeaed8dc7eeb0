"""Erasing deleted customers from stored tables. All people here are made up."""

from __future__ import annotations

import pytest

from builders import customers
from starload.plans import erasure, load
from starload.sources import tables

# Customer 1 is deleted (by a row without a stamp, which staging rejects), customer 2
# is deleted and inserted again, customer 3 lives on.
CHANGES = [
    (1, 1, 2, 1, 1, "town", 0), (1, 2, 2, 1, 2, "town", 0), (1, 3, 2, 1, 3, "town", 0),
    (2, 1, 4, 1, 1, "city", 1), (3, 1, 1, 1, 1, "city", None), (3, 2, 1, 1, 2, "town", 0), (4, 1, 2, 1, 2, "port", 3),
]


def stored(spark, root):
    return {
        "dim": load.stored_dimension(spark, root, "customer", 1).collect(),
        "staged": load.staged_batch(spark, root, "customer", 1).collect(),
        "quarantine": spark.read.parquet(load.staging_path(root, "customer", 1, "quarantine")).collect(),
    }


@pytest.fixture
def loaded(spark, tmp_path):
    root, changes = str(tmp_path), customers(spark, CHANGES)
    load.store_staged(changes, root, "customer", 1)
    load.merge_dimension(spark, root, 1, "customer")
    return root, changes


def test_erases_every_stored_table_and_nothing_else(spark, loaded):
    root, changes = loaded
    before = stored(spark, root)
    erasure.erase_customers(spark, changes, root, 1)
    after = stored(spark, root)
    assert [r.id for r in erasure.erased_ids(spark, root).collect()] == [1]
    for name, key in (("dim", "customer_id"), ("staged", "customer_id"), ("quarantine", "id")):
        assert len(after[name]) == len(before[name]) > 0
        nulled = [{**r.asDict(), **dict.fromkeys(erasure.PERSONAL)} if r[key] == 1 else r.asDict() for r in before[name]]
        assert sorted(map(repr, nulled)) == sorted(repr(r.asDict()) for r in after[name])
    erasure.erase_customers(spark, changes, root, 1)
    assert {k: sorted(map(repr, v)) for k, v in stored(spark, root).items()} == {k: sorted(map(repr, v)) for k, v in after.items()}


def test_a_stop_while_a_table_is_replaced_loses_nothing(spark, loaded, monkeypatch):
    root, changes = loaded
    path, rows = tables.snapshot_path(root, "dim_customer", 1), len(stored(spark, root)["dim"])
    write = tables.write_table

    def stop_halfway(df, target, *args, **kw):
        if target == path:
            write(df.limit(1), target, *args, **kw)
            raise RuntimeError("stopped")
        write(df, target, *args, **kw)

    monkeypatch.setattr(tables, "write_table", stop_halfway)
    with pytest.raises(RuntimeError):
        erasure.erase_customers(spark, changes, root, 1)
    monkeypatch.undo()
    assert spark.read.parquet(path).count() == 1
    erasure.erase_customers(spark, changes, root, 1)
    dim = stored(spark, root)["dim"]
    assert len(dim) == rows and {r.first_name for r in dim} == {None, "First2", "First3"}


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        erasure.erase_customers(spark, customers(spark, CHANGES), str(tmp_path), 1)

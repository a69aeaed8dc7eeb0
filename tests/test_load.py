"""The stored, batch-by-batch load: final tables, replay, empty batches and
acknowledgements."""

from __future__ import annotations

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from builders import counted, feeds, lsn
from starload.plans import load
from starload.plans.sales import DIMENSIONS, ORDER_ITEM, Star, read_changes, read_feeds
from starload.plans.staging import median_lsn


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    root = tempfile.mkdtemp(prefix="starload-load-")
    cut = median_lsn(read_changes(spark, sf0001, ORDER_ITEM))
    cuts = (cut,)
    results = load.load_all(spark, read_feeds(spark, sf0001), root, cuts)
    return root, cuts, results


def test_stored_tables_equal_in_memory_star(spark, sf0001, loaded):
    root, cuts, results = loaded
    star = Star.from_folder(spark, sf0001, cuts)
    assert [r.batch_id for r in results] == [1, 2]
    for spec in DIMENSIONS:
        stored = load.stored_dimension(spark, root, spec.name, 2)
        assert sorted(stored.collect()) == sorted(star.dimension(spec.name).collect())
    assert sorted(load.stored_fact(spark, root).collect()) == sorted(star.fact().collect())


def test_report_counts(spark, loaded):
    root, _, results = loaded
    fact = load.stored_fact(spark, root)
    for r in results:
        assert r.fact_rows == fact.where(F.col("batch_id") == r.batch_id).count()
    keys = [row.factkey for row in fact.orderBy("factkey").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_replaying_a_loaded_batch_changes_nothing(spark, sf0001, loaded):
    root, cuts, results = loaded
    before = sorted(load.stored_fact(spark, root).collect())
    dim_before = sorted(load.stored_dimension(spark, root, "customer", 2).collect())
    again = load.load_batch(spark, read_feeds(spark, sf0001), root, 2, cuts)
    assert again == results[1]
    assert sorted(load.stored_fact(spark, root).collect()) == before
    assert sorted(load.stored_dimension(spark, root, "customer", 2).collect()) == dim_before


def test_acknowledgements_written_per_batch(spark, loaded):
    root, _, _ = loaded
    ack = spark.read.parquet(load.ack_path(root, 2))
    assert ack.where(F.col("table_name") == "cdc_order_item").count() > 0
    assert ack.select("table_name").distinct().count() == 5
    assert ack.where(~F.col("lsn_hex").rlike("^0x[0-9a-f]{20}$")).count() == 0


def test_missing_previous_snapshot_is_an_error(spark, sf0001):
    root = tempfile.mkdtemp(prefix="starload-gap-")
    with pytest.raises(FileNotFoundError):
        load.load_batch(spark, read_feeds(spark, sf0001), root, 2, (lsn(5),))


def test_empty_first_batch_creates_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="starload-empty-")
    # Made-up rows: one customer, one order with one line, all above the cut.
    f = feeds(
        spark,
        customer=[(10, 1, 2, 1, 1, "town", 0)],
        order=[(11, 1, 2, 1, 100, 1, "5.00", 1)],
        item=[(11, 2, 2, 1, 500, 100, 9, "5.00", 1, 1)],
    )
    results = load.load_all(spark, f, root, cuts=(lsn(5),))
    first, second = results
    assert (first.staged, first.fact_rows, first.late_lines, first.ok) == (0, 0, 0, True)
    assert load.stored_dimension(spark, root, "customer", 1).count() == 0
    assert (second.fact_rows, second.ok) == (1, True)
    row = load.stored_fact(spark, root).first()
    assert (row.factkey, row.customerkey, row.productkey) == (1, 1, None)


def test_late_line_is_counted_not_loaded(spark):
    root = tempfile.mkdtemp(prefix="starload-late-")
    # Made-up rows: the order is inserted in batch 1, one of its lines in batch 2.
    f = feeds(
        spark,
        customer=[(1, 1, 2, 1, 1, "town", 0)],
        order=[(2, 1, 2, 1, 100, 1, "10.00", 1)],
        item=[(2, 2, 2, 1, 500, 100, 9, "5.00", 1, 1), (8, 1, 2, 1, 501, 100, 9, "5.00", 1, 2)],
    )
    first, second = load.load_all(spark, f, root, cuts=(lsn(5),))
    assert (first.fact_rows, first.ok) == (1, False)
    assert (second.fact_rows, second.late_lines, second.ok) == (0, 1, True)


def test_replica_merged_batch_by_batch_equals_whole(spark, sf0001):
    from starload.plans import replica
    from starload.plans.sales import ORDER

    root = tempfile.mkdtemp(prefix="starload-replica-")
    changes = read_changes(spark, sf0001, ORDER)
    cuts = (median_lsn(changes),)
    replica.load_replica_batch(spark, changes, ORDER, root, 1, cuts)
    second = sorted(replica.load_replica_batch(spark, changes, ORDER, root, 2, cuts).collect())
    assert second == sorted(replica.replica(changes, ORDER).collect())
    again = replica.load_replica_batch(spark, changes, ORDER, root, 2, cuts)
    assert sorted(again.collect()) == second


def small_feeds(spark):
    """Made-up changes: customer 1 moves in batch 2; LSN 3 holds only a before
    image, so nothing of it is staged."""
    return feeds(
        spark,
        customer=[(1, 1, 2, 1, 1, "town", 0), (3, 1, 3, 1, 1, "town", 0), (7, 1, 3, 1, 1, "town", 0), (7, 2, 4, 1, 1, "city", 5)],
        product=[(1, 2, 2, 1, 9, 4, "5.00", 0)],
        supplier=[(1, 3, 2, 1, 4, 0)],
        order=[(2, 1, 2, 1, 100, 1, "5.00", 1), (8, 1, 2, 1, 101, 1, "5.00", 6)],
        item=[(2, 2, 2, 1, 500, 100, 9, "5.00", 1, 1), (2, 2, 2, 1, 500, 100, 9, "5.00", 1, 1), (8, 2, 2, 1, 501, 101, 9, "5.00", 1, 6)],
    )


def write_source(spark, changes, root):
    from starload.plans.sales import SPECS
    from starload.sources import tables

    for entity, rows in changes.items():
        tables.write_snapshot(rows, root, SPECS[entity].table, 0)


def test_purge_waits_for_the_fact_and_leaves_unstaged_rows(spark, tmp_path):
    source, root, cuts = str(tmp_path / "source"), str(tmp_path / "lake"), (lsn(5),)
    changes = small_feeds(spark)
    write_source(spark, changes, source)
    load.run_tasks(spark, changes, root, 1, cuts, only=("staging", "dimdate", "dimcustomer"))
    with pytest.raises(FileNotFoundError, match="nothing may be purged"):
        load.purge_batch(spark, source, root, 1)
    load.load_batch(spark, changes, root, 1, cuts, resume=True)
    purged = {t: (n, gone, left) for _, t, n, gone, left in load.purge_batch(spark, source, root, 1)}
    assert purged["cdc_customer"] == (4, 1, 3)  # the lone before image stays
    assert purged["cdc_order_item"] == (3, 2, 1)  # both copies go
    assert purged["cdc_order"] == (2, 1, 1) and purged["cdc_product"] == purged["cdc_supplier"] == (1, 1, 0)
    assert load.purge_batch(spark, source, root, 1) == [(1, t, *n) for t, n in purged.items()]
    left = {s: load.source_copy(spark, source, s, 1) for s in changes}
    assert load.load_batch(spark, left, root, 2, cuts).fact_rows == 1
    assert dict((t, left) for _, t, _, _, left in load.purge_batch(spark, source, root, 2))["cdc_customer"] == 1


def test_tasks_run_by_name_and_resume(spark, tmp_path):
    root, changes = str(tmp_path), small_feeds(spark)
    with pytest.raises(FileNotFoundError, match="dimproduct of batch 1 needs staging"):
        load.run_task(spark, changes, root, 1, "dimproduct")
    load.run_tasks(spark, changes, root, 1, only=("staging", "dimdate", "dimcustomer"), run=1)
    with pytest.raises(FileNotFoundError, match="dimproduct, dimsupplier"):
        load.run_task(spark, changes, root, 1, "factorderitem")
    load.write_mark(spark, root, 1, "dimcustomer", 1, finished=False)  # as if stopped while writing
    for run in (2, 3):
        load.run_tasks(spark, changes, root, 1, run=run)
    runs = {task: load.read_mark(spark, root, 1, task).run for task in load.TASKS}
    assert runs == {"staging": 1, "dimdate": 1, "dimcustomer": 2, "dimproduct": 2, "dimsupplier": 2, "factorderitem": 2}
    whole = str(tmp_path / "whole")
    load.load_batch(spark, changes, whole, 1)
    assert sorted(load.stored_fact(spark, root).collect()) == sorted(load.stored_fact(spark, whole).collect())
    load.run_task(spark, changes, root, 1, "staging", run=4)
    load.run_tasks(spark, changes, root, 1, run=5)
    assert load.read_mark(spark, root, 1, "factorderitem").run == 2


def test_tables_in_another_format(spark, tmp_path):
    changes = small_feeds(spark)
    result = load.load_batch(spark, changes, str(tmp_path), 1, fmt="orc")
    assert (result.fact_rows, result.ok) == (2, True)
    assert [r.customerkey for r in load.stored_fact(spark, str(tmp_path), "orc").orderBy("factkey").collect()] == [1, 2]
    assert spark.read.orc(load.staging_path(str(tmp_path), "customer", 1)).count() == 2


def test_independent_tasks_run_at_once(spark, monkeypatch):
    together, order = threading.Barrier(3, timeout=20), []

    def run_task(spark, feeds, root, batch_id, task, *rest):
        if task in ("dimcustomer", "dimproduct", "dimsupplier"):
            together.wait()  # fails unless all three are running
        order.append(task)

    monkeypatch.setattr(load, "run_task", run_task)
    load.run_tasks(spark, {}, "unused", 1, resume=False)
    assert set(order[:2]) == {"staging", "dimdate"} and order[-1] == "factorderitem" and len(order) == 6


def test_entities_are_staged_at_once(spark, monkeypatch, tmp_path):
    together, store = threading.Barrier(5, timeout=20), load.store_staged

    def store_staged(*args):
        together.wait()
        store(*args)

    monkeypatch.setattr(load, "store_staged", store_staged)
    load.run_task(spark, small_feeds(spark), str(tmp_path), 1, "staging")
    assert load.read_mark(spark, str(tmp_path), 1, "staging").rows_stored == 8


def test_median_reads_the_changes_once(spark):
    rows, seen = counted(small_feeds(spark)["order_item"])
    assert median_lsn(rows) == lsn(2) and seen.value == 3


def test_purge_moves_no_rows_to_compare_lsns(spark, tmp_path):
    source, root, changes = str(tmp_path / "source"), str(tmp_path / "lake"), small_feeds(spark)
    write_source(spark, changes, source)
    load.load_batch(spark, changes, root, 1, (lsn(5),))
    load.purge_batch(spark, source, root, 1)
    unstaged = spark.read.parquet(load.staging_path(root, "customer", 1, "unstaged"))
    assert unstaged.count() == 0  # LSN 3 lies behind the last staged one, so it is not compared
    assert sorted(bytes(r.start_lsn) for r in load.source_copy(spark, source, "customer", 1).collect()) == [lsn(3), lsn(7), lsn(7)]

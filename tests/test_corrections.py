"""The corrected fact over batches of made-up changes, and against the replicas."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import counted, feeds, lsn
from starload.functions.money import line_amount
from starload.plans import corrections, load, replica
from starload.plans.sales import ORDER, ORDER_ITEM, Star, read_changes, resolve_keys

BEFORE = [t for t in load.TASKS if t != "factorderitem"]


def test_changes_reach_stored_rows(spark, tmp_path):
    changes = feeds(
        spark,
        # Customer 1's second version comes late, stamped before order 100.
        customer=[(1, 1, 2, 1, 1, "town", 0), (6, 1, 4, 1, 1, "city", 1)],
        product=[(1, 2, 2, 1, 9, 4, "5.00", 0)],
        supplier=[(1, 3, 2, 1, 4, 0)],
        order=[(2, 1, 2, 1, 100, 1, "5.00", 2), (2, 2, 2, 1, 101, 8, "5.00", 2), (2, 3, 2, 1, 102, 8, "5.00", 2), (2, 4, 2, 1, 5000, 8, "1.00", 2),
               (7, 1, 1, 1, 101, 8, "5.00", 2), (8, 1, 2, 1, 103, 8, "9.00", 3), (9, 9, 4, 1, 102, 8, "7.00", 9)],
        item=[(2, 5, 2, 1, 500, 100, 9, "5.00", 1, 2), (2, 6, 2, 1, 501, 101, 9, "5.00", 1, 2), (3, 1, 2, 1, 503, 103, 9, "9.00", 1, 2),
              (9, 1, 2, 1, 502, 102, 9, "7.00", 2, 9), (9, 2, 4, 1, 500, 100, 9, "5.00", 3, 9)],
    )
    root, cuts, states = str(tmp_path), (lsn(5),), []
    for batch in (1, 2, 2):
        load.run_tasks(spark, changes, root, batch, cuts, only=BEFORE)
        corrections.correct_batch(spark, changes, root, batch, cuts, orders_per_bucket=1000)
        states.append({(r.order_id, r.order_item_id): r for r in corrections.corrected_fact(spark, root, batch).collect()})
    first, second, again = states
    assert set(first) == {(100, 500), (101, 501), (102, None), (5000, None)}
    assert set(second) == {(100, 500), (102, 502), (103, 503), (5000, None)} and again == second
    assert second[100, 500].factkey == first[100, 500].factkey and second[5000, None] == first[5000, None]
    assert (first[100, 500].customerkey, second[100, 500].customerkey) == (1, 2)
    assert (second[100, 500].quantity, second[102, 502].total_amount) == (3, 7)
    keys = [r.factkey for r in second.values()]
    assert min(keys) > 0 and len(set(keys)) == len(keys)
    assert spark.read.parquet(f"{root}/fact_current/written=2").select("bucket").distinct().count() == 1


def test_equals_replicas_with_final_dimensions(spark, sf0001):
    found = corrections.fact_corrected(spark, sf0001)
    changes = {s.name: read_changes(spark, sf0001, s) for s in (ORDER, ORDER_ITEM)}
    orders, lines = (replica.replica(changes[s.name], s).drop("last_modified", "last_lsn") for s in (ORDER, ORDER_ITEM))
    inserted = changes["order"].where("operation = 2").groupBy(F.col("id").alias("order_id")).agg(
        F.max_by("last_modified", F.struct("start_lsn", "seqval")).alias("ts"))
    star = Star.from_folder(spark, sf0001, load.median_cuts(spark, sf0001))
    rows = orders.join(inserted, "order_id", "left").join(lines, "order_id", "left")
    rows = resolve_keys(rows, *[star.dimension(e) for e in ("customer", "product", "supplier")], star.calendar(), ts="ts")
    columns = [c for c in found.columns if c != "factkey"]
    expected = rows.withColumn("amount", line_amount("quantity", "unit_price")).select(*columns).collect()
    assert sorted(found.select(*columns).collect(), key=repr) == sorted(expected, key=repr)


def test_a_batch_reads_its_changes_once(spark, tmp_path):
    changes = feeds(  # made-up rows
        spark,
        order=[(2, 1, 2, 1, 100, 1, "5.00", 2), (2, 2, 4, 2, 100, 1, "6.00", 3)],
        item=[(2, 5, 2, 1, 500, 100, 9, "5.00", 1, 2)],
    )
    load.run_tasks(spark, changes, str(tmp_path), 1, only=BEFORE)
    orders, n_orders = counted(changes["order"])
    lines, n_lines = counted(changes["order_item"])
    corrections.correct_batch(spark, {"order": orders, "order_item": lines}, str(tmp_path), 1)
    assert (n_orders.value, n_lines.value) == (2, 1)
    row = corrections.corrected_fact(spark, str(tmp_path), 1).first()
    assert (row.factkey, row.order_item_id, row.total_amount) == (1, 500, 6)

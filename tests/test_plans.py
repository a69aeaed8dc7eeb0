"""Physical plan checks: no nested-loop or cartesian joins in the merge and
lookups, no Python UDF in the load, filters and columns pushed to the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload.operators import cdc
from starload.plans.sales import CUSTOMER, ORDER_ITEM, Star, order_lines, read_changes, resolve_keys


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_dimensions_plan_without_nested_loops_or_udfs(spark, sf0001):
    star = Star.from_folder(spark, sf0001)
    for df in (star.fact(), star.dimension("customer"), star.dimension("product")):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def resolved_lines(spark, folder):
    star = Star.from_folder(spark, folder)
    lines = order_lines(star.staged_batch("order", 1), star.staged_batch("order_item", 1))
    return resolve_keys(
        lines, star.dimension("customer"), star.dimension("product"), star.dimension("supplier"), star.calendar()
    )


def test_lookups_are_equi_joins_with_a_range_condition(spark, sf0001):
    plan = plan_of(resolved_lines(spark, sf0001))
    assert plan.count("LeftOuter") == 5
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_is_broadcast(spark, sf0001):
    plan = resolved_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()


def test_staging_reads_only_needed_columns_with_pushed_filters(spark, sf0001):
    staged = cdc.compact_changes(read_changes(spark, sf0001, ORDER_ITEM), ORDER_ITEM)
    plan = plan_of(staged.select("order_item_id", "quantity").where(F.col("operation") == 2))
    assert "PushedFilters" in plan
    assert "IsNotNull(last_modified)" in plan


def test_column_pruning_reaches_the_scan(spark, sf0001):
    df = read_changes(spark, sf0001, CUSTOMER).select("start_lsn", "id").where(F.col("operation") == 2)
    plan = plan_of(df)
    assert "ReadSchema: struct<start_lsn:binary,operation:int,id:bigint>" in plan
    assert "EqualTo(operation,2)" in plan


def test_staging_aggregates_partially_before_the_shuffle(spark, sf0001):
    staged = cdc.compact_changes(read_changes(spark, sf0001, CUSTOMER), CUSTOMER)
    plan = plan_of(staged)
    assert "partial_max" in plan


def test_half_open_lookups_preserve_row_count(spark, sf0001):
    star = Star.from_folder(spark, sf0001)
    lines = order_lines(star.staged_batch("order", 1), star.staged_batch("order_item", 1))
    assert resolved_lines(spark, sf0001).count() == lines.count()

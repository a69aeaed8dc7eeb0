"""The incremental star-schema load on stored tables: six tasks a batch.

A batch is a consecutive LSN range of the change tables. Its tasks are

- ``staging``: quarantine invalid rows and write each entity's staged batch;
- ``dimdate``: write the calendar once;
- ``dimcustomer``, ``dimproduct``, ``dimsupplier``: merge the dimension's
  snapshot b-1 with the staged batch into snapshot b;
- ``factorderitem``: build the batch's fact rows against the snapshots, number
  them above the keys of earlier batches, write partition ``batch_id=b`` and only
  then acknowledge the consumed LSNs.

Every task can be run by name. It reads only stored results, and a small mark
beside the tables says whether it finished and what it stored. A mark is taken
back before a task starts, so a half-written result counts as missing. A load
that stopped continues with the tasks that have no mark.

Batch b depends only on stored state after b-1 and on its own change rows, so
rerunning a batch reproduces its tables. Once its fact is written, its rows can be
purged from stored copies of the change tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starload.constants import OP_INSERT, OPEN_END
from starload.functions.dates import ts_ntz
from starload.functions.lsn import lsn_literal
from starload.operators import cdc
from starload.operators.calendar import date_dimension
from starload.operators.scd import scd2_merge
from starload.plans.common import at_once, union_all
from starload.plans.sales import (
    DIMENSIONS,
    ENTITIES,
    FACT_SCHEMA,
    ORDER_ITEM,
    SPECS,
    fact_rows,
    keyed_lines,
    read_changes,
    read_feeds,
    stage,
)
from starload.plans.staging import median_lsn
from starload.schema import EntitySpec, conform
from starload.sources import tables
from starload.sources.storage import scratch_folder

REPORT_SCHEMA = "batch_id int, staged long, dim_rows long, open_rows long, fact_rows long, late_lines long, ok boolean"
MARK_SCHEMA = "task string, run int, finished boolean, rows_stored long, open_rows long, max_key long, late_lines long, ok boolean"
PURGE_SCHEMA = "batch_id int, table_name string, rows_before long, purged long, remaining long"

# Each task and the tasks whose stored results it reads, in an order that works.
TASKS = {
    "staging": (),
    "dimdate": (),
    "dimcustomer": ("staging",),
    "dimproduct": ("staging",),
    "dimsupplier": ("staging",),
    "factorderitem": ("staging", "dimdate", "dimcustomer", "dimproduct", "dimsupplier"),
}


@dataclass
class BatchResult:
    batch_id: int
    staged: int
    dim_rows: int
    open_rows: int
    fact_rows: int
    late_lines: int
    ok: bool


def batch_range(cuts: Sequence, batch_id: int):
    """(lo, hi) LSN bounds of a batch: cut(b-1) < start_lsn <= cut(b)."""
    n = len(cuts) + 1
    if not 1 <= batch_id <= n:
        raise ValueError(f"batch {batch_id} is outside 1..{n} for {len(cuts)} cuts")
    lo = cuts[batch_id - 2] if batch_id >= 2 else None
    hi = cuts[batch_id - 1] if batch_id <= len(cuts) else None
    return lo, hi


def staging_path(root: str, entity: str, batch_id: int, kind: str = "staging") -> str:
    return f"{root.rstrip('/')}/{kind}/{entity}/batch={batch_id}"


def ack_path(root: str, batch_id: int) -> str:
    """Consumed LSNs of a batch, partitioned by change table."""
    return f"{root.rstrip('/')}/ack/batch={batch_id}"


def fact_path(root: str) -> str:
    return f"{root.rstrip('/')}/fact_order_item"


def calendar_path(root: str) -> str:
    return f"{root.rstrip('/')}/dim_date"


def mark_path(root: str, batch_id: int, task: str) -> str:
    return f"{root.rstrip('/')}/marks/batch={batch_id}/{task}"


def read_mark(spark: SparkSession, root: str, batch_id: int, task: str) -> Row | None:
    """What a finished task stored (one row), or None if it has to run."""
    path = mark_path(root, batch_id, task)
    if not tables.is_complete(spark, path):
        return None
    return spark.read.schema(MARK_SCHEMA).parquet(path).where("finished").first()


def write_mark(spark: SparkSession, root: str, batch_id: int, task: str, run: int, finished: bool, **stored) -> None:
    names = [c.split()[0] for c in MARK_SCHEMA.split(", ")][3:]
    row = (task, run, finished, *(stored.get(name) for name in names))
    tables.write_table(spark.createDataFrame([row], MARK_SCHEMA).coalesce(1), mark_path(root, batch_id, task))


def staged_batch(spark: SparkSession, root: str, entity: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    return tables.table_scan(spark, staging_path(root, entity, batch_id), fmt, SPECS[entity].staged_schema())


def stored_dimension(spark: SparkSession, root: str, entity: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    return tables.read_snapshot(spark, root, f"dim_{entity}", batch_id, SPECS[entity].dimension_schema(), fmt)


def stored_calendar(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return tables.table_scan(spark, calendar_path(root), fmt, date_dimension(spark).schema)


def stored_fact(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return tables.table_or_empty(spark, fact_path(root), FACT_SCHEMA, fmt)


def _keys_before(spark: SparkSession, root: str, batch_id: int, task: str) -> int:
    """The largest key after the previous batch, from its mark."""
    if batch_id == 1:
        return 0
    mark = read_mark(spark, root, batch_id - 1, task)
    if mark is None:
        raise FileNotFoundError(f"{task} of batch {batch_id} needs the same task of batch {batch_id - 1}, which is not stored under {root}")
    return mark.max_key


def store_staged(rows: DataFrame, root: str, entity: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one entity's staged batch, and beside it the rows staging must not use."""
    tables.write_table(cdc.quarantine(rows), staging_path(root, entity, batch_id, "quarantine"), fmt)
    tables.write_table(stage(rows, SPECS[entity]).sortWithinPartitions("start_lsn"), staging_path(root, entity, batch_id), fmt)


def _staging(spark: SparkSession, feeds: dict[str, DataFrame], root: str, batch_id: int, cuts: Sequence, fmt: str) -> dict:
    lo, hi = batch_range(cuts, batch_id)
    rows = {s.name: feeds[s.name].where(cdc.lsn_range(lo, hi)) for s in ENTITIES}
    at_once(partial(store_staged, rows[entity], root, entity, batch_id, fmt) for entity in reversed(rows))  # large ones first
    every = union_all(staged_batch(spark, root, s.name, batch_id, fmt).select("operation") for s in ENTITIES)
    return {"rows_stored": every.count()}


def merge_dimension(spark: SparkSession, root: str, batch_id: int, entity: str, fmt: str = "parquet") -> dict:
    """Merge a staged batch into the dimension's previous snapshot and store the
    next one; returns its counts."""
    spec = SPECS[entity]
    offset = _keys_before(spark, root, batch_id, f"dim{entity}")
    previous = stored_dimension(spark, root, entity, batch_id - 1, fmt)
    merged = scd2_merge(previous, staged_batch(spark, root, entity, batch_id, fmt), spec, offset=offset, validate=False)
    tables.write_snapshot(merged, root, f"dim_{entity}", batch_id, sort_by=["dimkey"], fmt=fmt)
    return dimension_counts(spark, root, batch_id, entity, fmt)


def dimension_counts(spark: SparkSession, root: str, batch_id: int, entity: str, fmt: str = "parquet") -> dict:
    """What the mark of a stored snapshot says."""
    counts = stored_dimension(spark, root, entity, batch_id, fmt).agg(
        F.count("*").alias("rows_stored"),
        F.count_if(F.col("end_date") == ts_ntz(OPEN_END)).alias("open_rows"),
        F.coalesce(F.max("dimkey"), F.lit(0)).alias("max_key"),
    )
    return counts.first().asDict()


def _calendar(spark: SparkSession, root: str, fmt: str) -> dict:
    tables.write_once(date_dimension(spark), calendar_path(root), partition_col="year", fmt=fmt)
    return {"rows_stored": stored_calendar(spark, root, fmt).count()}


def _fact(spark: SparkSession, root: str, batch_id: int, fmt: str) -> dict:
    orders, items = (staged_batch(spark, root, e, batch_id, fmt) for e in ("order", "order_item"))
    dims = {s.name: stored_dimension(spark, root, s.name, batch_id, fmt) for s in DIMENSIONS}
    offset = _keys_before(spark, root, batch_id, "factorderitem")
    resolved = keyed_lines(orders, items, dims, stored_calendar(spark, root, fmt), offset)
    tables.write_partition(conform(fact_rows(resolved, batch_id), FACT_SCHEMA), fact_path(root), fmt=fmt)

    written = stored_fact(spark, root, fmt).where(F.col("batch_id") == batch_id)
    totals = written.agg(F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    inserted = orders.where(F.col("operation") == OP_INSERT)
    expected = inserted.agg(F.coalesce(F.sum("total_amount"), F.lit(0)))
    late = items.where(F.col("operation") == OP_INSERT).join(inserted.select("order_id"), "order_id", "left_anti")
    acks = union_all(
        cdc.consumed_lsn_text(staged_batch(spark, root, s.name, batch_id, fmt)).withColumn("table_name", F.lit(s.table))
        for s in ENTITIES
    )
    # Rebalancing splits a large table's acknowledgements over tasks.
    acks = acks.hint("rebalance", "table_name")
    acknowledge = partial(tables.write_table, acks, ack_path(root, batch_id), fmt, partition_col="table_name")
    _, n_late, (n, amount), (total,) = at_once([acknowledge, late.count, totals.first, expected.first])
    return {"rows_stored": n, "max_key": offset + n, "late_lines": n_late, "ok": total == amount}


def run_task(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    batch_id: int,
    task: str,
    cuts: Sequence = (),
    run: int = 1,
    fmt: str = "parquet",
) -> None:
    """Run one task of a batch by name and mark it as finished. ``run`` is kept in
    the mark; ``fmt`` is the format of every stored table."""
    missing = [t for t in TASKS[task] if read_mark(spark, root, batch_id, t) is None]
    if missing:
        raise FileNotFoundError(f"{task} of batch {batch_id} needs {', '.join(missing)}, not stored under {root}")
    write_mark(spark, root, batch_id, task, run, finished=False)
    if task == "staging":
        stored = _staging(spark, feeds, root, batch_id, cuts, fmt)
    elif task == "dimdate":
        stored = _calendar(spark, root, fmt)
    elif task == "factorderitem":
        stored = _fact(spark, root, batch_id, fmt)
    else:
        stored = merge_dimension(spark, root, batch_id, task.removeprefix("dim"), fmt)
    write_mark(spark, root, batch_id, task, run, finished=True, **stored)


def run_tasks(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    batch_id: int,
    cuts: Sequence = (),
    only: Iterable[str] = tuple(TASKS),
    resume: bool = True,
    run: int = 1,
    fmt: str = "parquet",
) -> None:
    """Run the tasks ``only`` of a batch in order, those that don't need each other
    at once. With ``resume``, finished tasks are kept, unless something that they
    read is made anew."""
    waiting, done = set(only), set()
    while waiting:
        ready = [t for t in TASKS if t in waiting and not waiting & set(TASKS[t])]
        due = [t for t in ready if not resume or done & set(TASKS[t]) or read_mark(spark, root, batch_id, t) is None]
        at_once(partial(run_task, spark, feeds, root, batch_id, task, cuts, run, fmt) for task in due)
        waiting -= set(ready)
        done |= set(due)


def load_batch(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    root: str,
    batch_id: int,
    cuts: Sequence = (),
    resume: bool = False,
    fmt: str = "parquet",
) -> BatchResult:
    """Load one batch of the change feeds into the star schema under ``root``."""
    run_tasks(spark, feeds, root, batch_id, cuts, resume=resume, fmt=fmt)
    marks = {task: read_mark(spark, root, batch_id, task) for task in TASKS}
    dims, fact = [marks[f"dim{s.name}"] for s in DIMENSIONS], marks["factorderitem"]
    return BatchResult(
        batch_id,
        marks["staging"].rows_stored,
        sum(d.rows_stored for d in dims),
        sum(d.open_rows for d in dims),
        fact.rows_stored,
        fact.late_lines,
        fact.ok,
    )


def load_all(
    spark: SparkSession, feeds: dict[str, DataFrame], root: str, cuts: Sequence = (), fmt: str = "parquet"
) -> list[BatchResult]:
    """Load every batch in order."""
    return [load_batch(spark, feeds, root, b, cuts, fmt=fmt) for b in range(1, len(cuts) + 2)]


def report(spark: SparkSession, results: Sequence[BatchResult]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(r).values()) for r in results], REPORT_SCHEMA)


def source_copy(spark: SparkSession, root: str, entity: str, batch_id: int, fmt: str = "parquet") -> DataFrame:
    """A stored change table as it is after the purge of batch ``batch_id``; 0 is
    the table before any purge."""
    spec = SPECS[entity]
    path = tables.snapshot_path(root, spec.table, batch_id)
    if not tables.is_complete(spark, path, fmt):
        raise FileNotFoundError(f"{spec.table} has no complete copy after batch {batch_id} under {root}")
    return conform(tables.table_scan(spark, path, fmt, spec.change_schema()), spec.change_schema())


def purge_batch(spark: SparkSession, source: str, root: str, batch_id: int, fmt: str = "parquet") -> list[tuple]:
    """Remove the change rows that a batch consumed from the stored change tables
    under ``source``; returns (batch_id, table, rows before, purged, remaining).

    A row goes if its LSN was staged from its own table, with all that
    staging dropped. The rows left are written beside the table they come from,
    for the next batch to read, so a stop loses nothing and a repeated purge
    gives the same tables. Without a stored fact of the batch nothing is purged.
    """
    if read_mark(spark, root, batch_id, "factorderitem") is None:
        raise FileNotFoundError(f"the fact of batch {batch_id} is not stored under {root}, so nothing may be purged")

    def purge(spec: EntitySpec) -> tuple:
        before = source_copy(spark, source, spec.name, batch_id - 1, fmt)
        staged = staged_batch(spark, root, spec.name, batch_id, fmt)
        first, last = staged.agg(F.min("start_lsn"), F.max("start_lsn")).first()
        left = before
        if first is not None:
            # Only LSNs are compared. Few of the batch's range were not staged, so
            # the rows themselves mostly need not move.
            inside = F.coalesce(cdc.lsn_range(hi=last) & (F.col("start_lsn") >= lsn_literal(first)), F.lit(False))
            unstaged = cdc.pending_changes(before.where(inside).select("start_lsn"), staged).distinct()
            path = staging_path(root, spec.name, batch_id, "unstaged")
            tables.write_table(unstaged, path, fmt)
            stays = tables.table_scan(spark, path, fmt, unstaged.schema).withColumn("_stays", F.lit(True))
            left = before.join(stays, "start_lsn", "left").where(~inside | F.col("_stays")).select(*before.columns)
        tables.write_snapshot(left, source, spec.table, batch_id, fmt=fmt)
        n, n_left = before.count(), source_copy(spark, source, spec.name, batch_id, fmt).count()
        return batch_id, spec.table, n, n - n_left, n_left

    return at_once(partial(purge, spec) for spec in ENTITIES)


def median_cuts(spark: SparkSession, folder: str) -> tuple:
    """One cut at the order lines' median LSN: two batches of real work. An
    empty table has none."""
    cut = median_lsn(read_changes(spark, folder, ORDER_ITEM))
    return () if cut is None else (cut,)


def incremental_load(spark: SparkSession, folder: str, cuts: Sequence = (), root: str | None = None) -> DataFrame:
    """Load the change tables of ``folder`` batch after batch into ``root``
    (default: a new folder under the session's checkpoint folder) and report
    each batch's result."""
    root = root or scratch_folder(spark, "load")
    return report(spark, load_all(spark, read_feeds(spark, folder), root, cuts))


def incremental_load_two_batches(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The load in two batches, the second building on what the first stored."""
    return incremental_load(spark, folder, median_cuts(spark, folder) or (b"",), root)


def load_and_purge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load a stored copy of the change tables in two batches and drain it: after
    each batch's fact is written, the change rows it consumed are removed, and
    the next batch reads what is left."""
    root = root or scratch_folder(spark, "drain")
    source, cuts = f"{root}/source", median_cuts(spark, folder) or (b"",)
    feeds = read_feeds(spark, folder)
    at_once(partial(tables.write_snapshot, feeds[s.name], source, s.table, 0) for s in ENTITIES)
    rows = []
    for batch in (1, 2):
        feeds = {s.name: source_copy(spark, source, s.name, batch - 1) for s in ENTITIES}
        load_batch(spark, feeds, root, batch, cuts)
        rows += purge_batch(spark, source, root, batch)
    return spark.createDataFrame(rows, PURGE_SCHEMA)


def resume_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load everything as one batch, stopped after three of its six tasks and then
    continued: which run stored each task's result, and its rows."""
    root, feeds = root or scratch_folder(spark, "resumed"), read_feeds(spark, folder)
    run_tasks(spark, feeds, root, 1, only=("staging", "dimdate", "dimcustomer"), run=1)
    run_tasks(spark, feeds, root, 1, run=2)
    marks = union_all(spark.read.schema(MARK_SCHEMA).parquet(mark_path(root, 1, task)) for task in TASKS)
    return marks.select("task", "run", "rows_stored")

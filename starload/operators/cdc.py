"""Change-table operators: validation, compaction, transaction maxima, purge.

A change table holds row images of one source table. Each image carries the
commit position of its transaction (``start_lsn``), its order within the
transaction (``seqval``), an operation code (1 delete, 2 insert, 3 update
before image, 4 update after image) and a ``command_id``.

All grouping here is expressed as aggregation rather than windows, so partial
aggregation collapses repeated copies and hot keys on the map side before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.constants import OP_AFTER, OP_BEFORE, OP_DELETE, OP_INSERT, OPEN_END
from starload.functions.lsn import lsn_hex, lsn_literal
from starload.schema import EntitySpec
from starload.functions.dates import ts_ntz

LOG_ORDER = ("start_lsn", "seqval", "operation")


def invalid_reason(open_end=OPEN_END) -> Column:
    """Why staging must quarantine a row, or null for a valid row.

    The first reason that applies: an operation outside 1 to 4, a null
    ``last_modified``, or a ``last_modified`` at or after the open end.
    """
    op = F.col("operation")
    ts = F.col("last_modified")
    return (
        F.when(op.isNull() | ~op.between(1, 4), F.lit("bad_operation"))
        .when(ts.isNull(), F.lit("null_last_modified"))
        .when(ts >= ts_ntz(open_end), F.lit("past_sentinel"))
    )


def is_valid(open_end=OPEN_END) -> Column:
    """A plain conjunction, so each term can be pushed to the scan."""
    ts = F.col("last_modified")
    return F.col("operation").between(1, 4) & ts.isNotNull() & (ts < ts_ntz(open_end))


def quarantine(changes: DataFrame, open_end=OPEN_END) -> DataFrame:
    """Rows staging must not use, each copy kept, with a ``reason`` column."""
    return changes.withColumn("reason", invalid_reason(open_end)).where(F.col("reason").isNotNull())


def split_updates(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Update images (3, 4) and all other rows; a null code is in neither."""
    is_update = F.col("operation").isin(OP_BEFORE, OP_AFTER)
    return changes.where(is_update), changes.where(~is_update)


def route_by_operation(staged: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Staged rows whose operation is one of ``codes``."""
    return staged.where(F.col("operation").isin(*codes))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL ``UNION``: union by name, exact duplicates removed."""
    return a.unionByName(b).distinct()


def txn_max(changes: DataFrame) -> DataFrame:
    """Per LSN: largest operation and largest command id, taken independently,
    and the number of rows including repeated copies."""
    return changes.groupBy("start_lsn").agg(
        F.max("operation").alias("max_operation"),
        F.max("command_id").alias("max_command"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def last_updates(changes: DataFrame) -> DataFrame:
    """Update images whose operation and command id are both the largest of their
    transaction, each copy kept."""
    updates, _ = split_updates(changes)
    maxima = txn_max(changes).select("start_lsn", F.col("max_operation").alias("operation"), F.col("max_command").alias("command_id"))
    return updates.join(maxima, ["start_lsn", "operation", "command_id"], "left_semi").select(*changes.columns)


def last_after_images(after: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``group``, the after image with the largest (command_id, seqval).

    Implemented as a ``max`` over a struct, so partial aggregation keeps one
    candidate per group and map task before the shuffle.
    """
    others = [c for c in columns if c not in group and c not in ("command_id", "seqval")]
    fields = ["command_id", "seqval", *others]
    picked = after.groupBy(*group).agg(F.max(F.struct(*fields)).alias("_best"))
    return picked.select(*group, *[F.col("_best")[c].alias(c) for c in fields])


def compact_changes(changes: DataFrame, spec: EntitySpec, scope: str = "key", open_end=OPEN_END) -> DataFrame:
    """Compact raw change rows into one staged batch.

    ``scope='key'`` (the default): invalid rows are dropped, exact repeats count
    once, every insert and delete is kept, and per (start_lsn, id) only the after
    image with the largest command id; before images are never kept.

    ``scope='transaction'``: the per-transaction rule. Per start_lsn take the
    largest operation and the largest command id independently; keep update
    images equal to both maxima and every row that is not an update image. No
    validation applies. A transaction that updates several keys therefore keeps
    only its last command, and a lone before image survives.
    """
    if scope == "key":
        valid = changes.where(is_valid(open_end))
        inserts_deletes = valid.where(F.col("operation").isin(OP_INSERT, OP_DELETE)).distinct()
        after = valid.where(F.col("operation") == OP_AFTER)
        last_after = last_after_images(after, ["start_lsn", "id"], changes.columns)
        kept = inserts_deletes.unionByName(last_after.select(*changes.columns))
        return kept.select(*spec.staged_columns())
    if scope == "transaction":
        rows = changes.distinct()
        _, others = split_updates(rows)
        kept = others.where(F.col("operation").isNotNull()).unionByName(last_updates(rows))
        return kept.select(*spec.staged_columns())
    raise ValueError(f"scope must be 'key' or 'transaction', not {scope!r}")


def consumed_lsns(staged: DataFrame) -> DataFrame:
    """Distinct LSNs of a staged batch: the transactions it consumed, with all
    their rows, including rows compaction dropped."""
    return staged.select("start_lsn").distinct()


def consumed_lsn_text(staged: DataFrame) -> DataFrame:
    """Consumed LSNs as acknowledgement text, '0x' and lowercase hex."""
    return consumed_lsns(staged).select(lsn_hex("start_lsn").alias("lsn_hex"))


def pending_changes(changes: DataFrame, consumed: DataFrame) -> DataFrame:
    """Change rows whose transaction was not consumed; repeated copies stay."""
    return changes.join(consumed.select("start_lsn"), "start_lsn", "left_anti").select(*changes.columns)


def lsn_range(lo=None, hi=None) -> Column:
    """``lo < start_lsn <= hi``; a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("start_lsn") > lsn_literal(lo))
    if hi is not None:
        cond = cond & (F.col("start_lsn") <= lsn_literal(hi))
    return cond


def batch_of(cuts: Sequence) -> Column:
    """Batch number of a row under ascending LSN cuts.

    Batch b (from 1) holds cut(b-1) < start_lsn <= cut(b); the last batch holds
    everything above the last cut.
    """
    b = F.lit(1)
    for cut in cuts:
        b = b + (F.col("start_lsn") > lsn_literal(cut)).cast("int")
    return b.cast("int")


def last_images(changes: DataFrame, columns: Sequence[str], more: Mapping[str, Column] | None = None) -> DataFrame:
    """Per id, its last insert, after image or delete in log order.

    Log order is (start_lsn, seqval, operation). Before images are ignored and
    repeated copies collapse. A ``max`` over a struct led by the log position
    keeps the aggregation partial, so a hot id costs one row per map task.
    ``more`` names further aggregates over the same images.
    """
    rows = changes.where(F.col("operation").isin(OP_INSERT, OP_AFTER, OP_DELETE))
    rest = [c for c in columns if c not in LOG_ORDER and c != "id"]
    best = F.max(F.struct(*[F.col(c) for c in LOG_ORDER], *[F.col(c) for c in rest]))
    others = [column.alias(name) for name, column in (more or {}).items()]
    return rows.groupBy("id").agg(best.alias("_last"), *others).select(
        "id", *[F.col("_last")[c].alias(c) for c in (*LOG_ORDER, *rest)], *(more or {})
    )


def net_changes(changes: DataFrame, columns: Sequence[str], lo=None, hi=None) -> DataFrame:
    """Net effect per id of the changes with lo < start_lsn <= hi.

    Per id in log order: a last delete gives operation 1, unless the first image
    in range is an insert, then nothing; otherwise 2 if the first image is an
    insert, else 4. The row carries the last image's values.
    """
    rows = changes.where(lsn_range(lo, hi) & F.col("operation").isin(OP_INSERT, OP_AFTER, OP_DELETE))
    rest = [c for c in columns if c not in LOG_ORDER and c != "id"]
    first = F.min(F.struct(*[F.col(c) for c in LOG_ORDER]))
    last = F.max(F.struct(*[F.col(c) for c in LOG_ORDER], *[F.col(c) for c in rest]))
    per_id = rows.groupBy("id").agg(first.alias("_first"), last.alias("_last"))
    first_insert = F.col("_first.operation") == OP_INSERT
    last_delete = F.col("_last.operation") == OP_DELETE
    net_op = F.when(last_delete, F.lit(OP_DELETE)).when(first_insert, F.lit(OP_INSERT)).otherwise(F.lit(OP_AFTER))
    return per_id.where(~(last_delete & first_insert)).select(
        F.col("_last.start_lsn").alias("start_lsn"),
        net_op.cast("int").alias("operation"),
        F.col("id"),
        *[F.col("_last")[c].alias(c) for c in rest],
    )

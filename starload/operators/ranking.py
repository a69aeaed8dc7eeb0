"""Ranking, running totals and neighbour values that stay parallel when one
group is hot.

A plain ``Window.partitionBy(group)`` moves every row of a group into one
task. These helpers first shrink or split the group, then rank or sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank", salt: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    ``order`` must be a total order within a group. Rows are first cut to the
    top ``k`` of each (group, salt) slice, where the salt is a hash of the whole
    row, so a hot group is ranked by ``salt`` tasks; the final ranking sees at
    most ``k * salt`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt)))
    pre = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_name) <= k).drop("_salt", "_pre")


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    total_name: str = "running_total",
    count_name: str = "running_count",
) -> DataFrame:
    """Cumulative sum of ``value`` and row count per ``group`` in ``order``.

    ``chunk`` must be a non-null, coarse function of the ordering that never
    decreases along it (for example the day of a leading timestamp). Each
    group is split into chunks: one window per (group, chunk) gives the
    running sum inside the chunk, a second, small window over per-chunk
    totals gives each chunk's offset. A hot group is then spread over as many
    tasks as it has chunks. The sum is null until the first non-null value.
    """
    chunked, keys = _with_safe_keys(df.withColumn("_chunk", chunk), group)
    parts = [*keys, "_chunk"]
    totals = chunked.groupBy(*parts).agg(F.sum(value).alias("_chunk_sum"), F.count(F.lit(1)).alias("_chunk_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts,
        F.sum("_chunk_sum").over(before).alias("_off_sum"),
        F.coalesce(F.sum("_chunk_n").over(before), F.lit(0)).alias("_off_n"),
    )
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_in_sum", F.sum(value).over(inside)).withColumn("_in_n", F.count(F.lit(1)).over(inside))
    joined = local.join(offsets, parts)
    both_null = F.col("_in_sum").isNull() & F.col("_off_sum").isNull()
    total = F.when(~both_null, F.coalesce(F.col("_in_sum"), F.lit(0)) + F.coalesce(F.col("_off_sum"), F.lit(0)))
    return joined.withColumn(total_name, total).withColumn(count_name, F.col("_in_n") + F.col("_off_n")).drop(
        *parts, "_in_sum", "_in_n", "_off_sum", "_off_n"
    )


_DEFAULTS = {
    "string": "",
    "boolean": False,
}


def _with_safe_keys(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a non-null stand-in for each key column: its null flag and its
    value with nulls replaced by a default of the same type. Windows, groups
    and equi-joins on the stand-ins share one hash partitioning and still
    keep rows whose key is null apart from the others."""
    types = dict(df.dtypes)
    names = []
    for i, c in enumerate(cols):
        t = types[c]
        default = F.lit(_DEFAULTS.get(t, 0)).cast(t) if t not in ("binary",) else F.lit(bytearray())
        if t.startswith("struct") or t.startswith("array") or t.startswith("map"):
            raise TypeError(f"key column {c} must be a plain value, not {t}")
        df = df.withColumn(f"_kn{i}", F.col(c).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(c), default))
        names += [f"_kn{i}", f"_kv{i}"]
    return df, names


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add, per ``group`` in ``order``, the previous row's ``values`` (as
    ``prefix + value``) and ``has_previous``.

    ``chunk`` must be non-null and never decrease along ``order`` within a
    group. Rows are windowed per (group, chunk); the first row of a chunk
    takes the last values of the group's previous chunk from a small table of
    per-chunk summaries, so a hot group is spread over one task per chunk.
    """
    chunked, keys = _with_safe_keys(df.withColumn("_chunk", chunk), group)
    parts = [*keys, "_chunk"]
    inner = Window.partitionBy(*parts).orderBy(*order)
    local = chunked.withColumn("_rn", F.row_number().over(inner))
    for v in values:
        local = local.withColumn(f"_in_{v}", F.lag(v).over(inner))
    last = F.max(F.struct(*[F.col(o) for o in order], *[F.col(v).alias(f"_v_{v}") for v in values]))
    summary = chunked.groupBy(*parts).agg(last.alias("_last"))
    between = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(
        *parts,
        F.lag(F.lit(1)).over(between).isNotNull().alias("_has_prev_chunk"),
        *[F.lag(F.col("_last")[f"_v_{v}"]).over(between).alias(f"_pc_{v}") for v in values],
    )
    joined = local.join(summary, parts)
    first = F.col("_rn") == 1
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(first, F.col(f"_pc_{v}")).otherwise(F.col(f"_in_{v}")))
    out = out.withColumn("has_previous", ~first | F.col("_has_prev_chunk"))
    drop = [*parts, "_rn", "_has_prev_chunk", *[f"_in_{v}" for v in values], *[f"_pc_{v}" for v in values]]
    return out.drop(*drop)


def running_max_and_next(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    running_name: str,
    next_name: str,
) -> DataFrame:
    """Per ``group`` in ``order``: the running maximum of ``value`` and the
    next row's running maximum (null for the last row).

    Split like :func:`previous_in_order`: running maxima inside each
    (group, chunk), offset by the maximum of all earlier chunks; the next
    value of a chunk's last row is the following chunk's first running
    maximum.
    """
    chunked, keys = _with_safe_keys(df.withColumn("_chunk", chunk), group)
    parts = [*keys, "_chunk"]
    inner = Window.partitionBy(*parts).orderBy(*order)
    local = chunked.withColumn("_lmax", F.max(value).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    local = local.withColumn("_lnext", F.lead("_lmax").over(inner)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(inner).isNull()
    )
    first_value = F.min(F.struct(*[F.col(o) for o in order], F.col(value).alias("_fv")))["_fv"]
    summary = chunked.groupBy(*parts).agg(F.max(value).alias("_cmax"), first_value.alias("_first"))
    between = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_prev", F.max("_cmax").over(between.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.withColumn("_first_run", F.greatest("_first", "_prev"))
    summary = summary.select(*parts, "_prev", F.lead("_first_run").over(between).alias("_next_first"))
    joined = local.join(summary, parts)
    running = F.greatest(F.col("_lmax"), F.col("_prev"))
    following = F.when(~F.col("_is_last"), F.greatest(F.col("_lnext"), F.col("_prev"))).otherwise(F.col("_next_first"))
    out = joined.withColumn(running_name, running).withColumn(next_name, following)
    return out.drop(*parts, "_lmax", "_lnext", "_is_last", "_prev", "_next_first")

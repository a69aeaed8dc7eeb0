"""Point-in-time (as-of) lookups against type 2 dimensions.

A lookup is a left join on key equality plus a validity predicate. Keeping the
equality term lets Spark plan a hash or sort-merge join (with adaptive
execution choosing broadcast at run time for a small dimension and splitting
skewed keys), never a nested loop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def point_in_time(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    columns: Mapping[str, str],
    bounds: str = "half_open",
    dim_key: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to the ``dim`` version valid at ``df[ts]``.

    ``key`` is the column of ``df`` holding the natural key, ``dim_key`` the
    dimension's natural key column (default: the same name). ``columns`` maps
    output names to dimension columns to carry over, e.g.
    ``{'customerkey': 'dimkey'}``. With ``bounds='half_open'`` a version matches
    when start_date <= ts < end_date; with ``bounds='closed'`` the end is
    included too, so a timestamp equal to one version's end and the next one's
    start matches both. No match gives nulls; ``df``'s rows are never lost.
    """
    dim_key = dim_key or key
    lookup = dim.select(
        F.col(dim_key).alias("_pit_key"),
        F.col("start_date").alias("_pit_start"),
        F.col("end_date").alias("_pit_end"),
        *[F.col(src).alias(out) for out, src in columns.items()],
    )
    t = F.col(ts)
    if bounds == "half_open":
        valid = (F.col("_pit_start") <= t) & (t < F.col("_pit_end"))
    elif bounds == "closed":
        valid = (F.col("_pit_start") <= t) & (t <= F.col("_pit_end"))
    else:
        raise ValueError(f"bounds must be 'half_open' or 'closed', not {bounds!r}")
    cond: Column = (F.col(key) == F.col("_pit_key")) & valid
    return df.join(lookup, cond, "left").drop("_pit_key", "_pit_start", "_pit_end")


def point_in_time_merge(
    df: DataFrame, dim: DataFrame, key: str, ts: str, columns: Mapping[str, str], dim_key: str | None = None, unit: str = "day"
) -> DataFrame:
    """The half-open lookup of :func:`point_in_time` for keys with very many rows
    and versions.

    The join compares each row with all versions of its key. Here rows and
    versions are put in time order together, and each row takes the last version
    that started before it, so the work grows with rows plus versions. A key's
    time is split into calendar ``unit`` pieces, each sorted on its own; a small
    table carries the last version of earlier pieces over. A key's versions must
    not overlap, as in a type 2 dimension.
    """
    found = F.struct(F.col("end_date").alias("_until"), *[F.col(src).alias(out) for out, src in columns.items()])
    versions = dim.where(F.col("start_date") < F.col("end_date")).select(
        F.col(dim_key or key).alias("_key"), F.col("start_date").alias("_at"), found.alias("_version")
    )
    rows = df.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), F.struct(*df.columns).alias("_row"))
    both = versions.unionByName(rows, allowMissingColumns=True)
    # Rows without a time match nothing; they are spread over early days, before any version.
    early = F.date_add(F.lit("0001-01-01").cast("date"), F.pmod(F.xxhash64("_row"), F.lit(1000)).cast("int"))
    both = both.withColumn("_piece", F.coalesce(F.date_trunc(unit, "_at").cast("timestamp_ntz"), early.cast("timestamp_ntz")))

    inside = Window.partitionBy("_key", "_piece").orderBy("_at", F.col("_row").isNotNull())
    local = both.withColumn("_here", F.last("_version", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))

    last = F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last")
    pieces = both.where("_key is not null").groupBy("_key", "_piece").agg(last)
    earlier = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select("_key", "_piece", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    out = local.where("_row is not null").join(carried, ["_key", "_piece"], "left")
    match = F.coalesce("_here", "_before")
    valid = F.col("_key").isNotNull() & (F.col("_at") < match["_until"])
    return out.select("_row.*", *[F.when(valid, match[name]).alias(name) for name in columns])

"""Slowly changing (type 2) dimensions.

A dimension holds one row per version of a natural key: a dense surrogate key
``dimkey``, the payload, and a half-open validity interval
``[start_date, end_date)``. The open (current) version ends at ``OPEN_END``.

Versions of a key are chained in log order, (start_lsn, command_id,
operation). Business stamps may run backwards against log order, so
``start_date`` is the running maximum of ``last_modified`` over that order: a
tie or regression gives an empty interval, which no half-open lookup matches.
Each version ends where the next begins, so a key's intervals meet without gap
or overlap and exactly one row per key is open.

Merging batch by batch gives the same table as one pass over all batches,
because batches are consecutive LSN ranges: every version of a later batch
follows every stored version of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.constants import OP_AFTER, OP_INSERT, OPEN_END
from starload.operators.keys import max_key, with_surrogate_key
from starload.operators.ranking import running_max_and_next
from starload.schema import EntitySpec, conform
from starload.functions.dates import day_or_first, ts_ntz

CHAIN_ORDER = ("start_lsn", "command_id", "operation")


def open_version(changes: DataFrame, spec: EntitySpec, open_end=OPEN_END) -> DataFrame:
    """Turn staged changes into unchained versions: start at ``last_modified``,
    end at the open end, capture columns dropped."""
    return changes.select(
        F.col(spec.key),
        *[F.col(n) for n in spec.payload_names],
        F.col("last_modified").alias("start_date"),
        ts_ntz(open_end).alias("end_date"),
    )


def current_versions(dim: DataFrame, open_end=OPEN_END) -> DataFrame:
    """The open version of every key."""
    return dim.where(F.col("end_date") == ts_ntz(open_end))


def closed_versions(dim: DataFrame, open_end=OPEN_END) -> DataFrame:
    return dim.where(F.col("end_date") != ts_ntz(open_end))


def as_of(dim: DataFrame, ts, open_end=OPEN_END) -> DataFrame:
    """Per key, the version with start_date <= ts < end_date."""
    t = ts_ntz(ts)
    return dim.where((F.col("start_date") <= t) & (t < F.col("end_date")))


def _versions(staged: DataFrame) -> DataFrame:
    """Staged inserts and after images are versions; deletes are not applied."""
    return staged.where(F.col("operation").isin(OP_INSERT, OP_AFTER))


def _chain(rows: DataFrame, spec: EntitySpec, open_end) -> DataFrame:
    """Set start_date to the running maximum of ``_ts`` and end_date to the next
    version's start_date, per key in (``_seq``, start_lsn, command_id,
    operation) order.

    Keys are split into chunks of their LSN's leading four bytes (a prefix
    of log order), so a key with a large share of all versions is chained by
    many tasks; the chunking never changes the result.
    """
    prefix = F.coalesce(F.substring(F.col("start_lsn"), 1, 4), F.lit(bytearray()))
    chunk = F.struct(F.col("_seq").alias("s"), prefix.alias("p"))
    chained = running_max_and_next(
        rows, [spec.key], ["_seq", *CHAIN_ORDER], "_ts", chunk, "start_date", "_next_start"
    )
    return chained.withColumn("end_date", F.coalesce(F.col("_next_start"), ts_ntz(open_end))).drop("_next_start")


def untouched_versions(dim: DataFrame, keys: DataFrame, key: str, open_end=OPEN_END) -> DataFrame:
    """Rows that a merge leaves as they are: closed ones, and open ones of keys
    that are not among ``keys``."""
    return closed_versions(dim, open_end).unionByName(current_versions(dim, open_end).join(keys, key, "left_anti"))


def number_versions(versions: DataFrame, spec: EntitySpec, offset: int, batch: Column | None = None) -> DataFrame:
    """Give versions dense keys from offset + 1 in (batch, operation, start_lsn,
    command_id, key) order: inserts before updates within a batch."""
    order = ([batch] if batch is not None else []) + [
        F.col("operation"),
        F.col("start_lsn"),
        F.col("command_id"),
        F.col(spec.key),
    ]
    return with_surrogate_key(versions, "dimkey", order, offset)


def build_dimension(staged: DataFrame, spec: EntitySpec, cuts: Sequence = (), open_end=OPEN_END) -> DataFrame:
    """The dimension after loading every batch of ``staged``, in one pass.

    ``cuts`` split the staged rows into consecutive LSN batches; they only
    affect key numbering, since batches are numbered first.
    """
    from starload.operators.cdc import batch_of

    versions = _versions(staged).withColumn("_batch", batch_of(cuts))
    keyed = number_versions(versions, spec, 0, F.col("_batch"))
    rows = keyed.withColumn("_seq", F.lit(1)).withColumn("_ts", F.col("last_modified"))
    return conform(_chain(rows, spec, open_end), spec.dimension_schema())


def scd2_merge(
    dim: DataFrame,
    staged: DataFrame,
    spec: EntitySpec,
    open_end=OPEN_END,
    offset: int | None = None,
    validate: bool = True,
) -> DataFrame:
    """Merge one staged batch into a stored dimension.

    Closed rows and open rows of keys the batch does not touch pass through
    unchanged. For touched keys, the stored open row heads the chain, followed
    by the batch's versions in log order; the stored row keeps its key,
    payload and start, and is closed at the first new version's start. New
    versions are numbered above the stored maximum, inserts first. Existing
    keys never change. ``offset`` is the stored maximum dimkey when the caller
    already knows it (0 for an empty dimension).

    With ``validate`` the batch is first checked for versions a dimension
    cannot hold (null key or stamp, stamp at or after the open end) and a
    ``ValueError`` is raised; input from staging never has them, so the
    sales jobs skip the check.
    """
    if validate:
        bad = validate_versions(staged, spec, open_end).limit(1).count()
        if bad:
            raise ValueError(
                f"{spec.name} changes hold versions with a null {spec.key} or last_modified, "
                f"or a last_modified at or after {open_end}; stage them first"
            )
    versions = _versions(staged)
    if offset is None:
        offset = max_key(dim, "dimkey")
    keyed = number_versions(versions, spec, offset)
    touched = keyed.select(spec.key).distinct()
    untouched = untouched_versions(dim, touched, spec.key, open_end)
    heads = current_versions(dim, open_end).join(touched, spec.key, "left_semi").select(
        "dimkey",
        spec.key,
        *spec.payload_names,
        F.lit(0).alias("_seq"),
        F.lit(None).cast("binary").alias("start_lsn"),
        F.lit(None).cast("int").alias("command_id"),
        F.lit(None).cast("int").alias("operation"),
        F.col("start_date").alias("_ts"),
    )
    tails = keyed.select(
        "dimkey",
        spec.key,
        *spec.payload_names,
        F.lit(1).alias("_seq"),
        "start_lsn",
        "command_id",
        "operation",
        F.col("last_modified").alias("_ts"),
    )
    chained = _chain(heads.unionByName(tails), spec, open_end)
    schema = spec.dimension_schema()
    return conform(untouched, schema).unionByName(conform(chained, schema))


def validate_versions(staged: DataFrame, spec: EntitySpec, open_end=OPEN_END) -> DataFrame:
    """Versions a dimension cannot hold: a null key or stamp, or a stamp at or
    after the open end. Staging quarantines such rows, so this is empty for
    staged input."""
    ts = F.col("last_modified")
    bad = F.col(spec.key).isNull() | ts.isNull() | (ts >= ts_ntz(open_end))
    return _versions(staged).where(bad)


def repair_dimension(damaged: DataFrame, spec: EntitySpec, open_end=OPEN_END) -> DataFrame:
    """Rebuild a dimension's intervals from its rows alone.

    Rows may be repeated, and versions that were superseded may also have stayed
    open. Each dimkey is kept once; per key, versions in (start_date, dimkey) order
    end where the next one starts, and the last is open. Rows that share a
    dimkey but differ in more than end_date raise a ``ValueError``: no rule says
    which of them is right. Repairing twice changes nothing.
    """
    whole = F.struct(spec.key, *spec.payload_names, "start_date")
    each = damaged.groupBy("dimkey").agg(F.max(whole).alias("row"), (~F.min(whole).eqNullSafe(F.max(whole))).alias("torn"))
    torn = [r.dimkey for r in each.where("torn").select("dimkey").limit(5).collect()]
    if torn:
        raise ValueError(f"rows of {spec.name} with the same dimkey differ in more than end_date, such as {torn}")
    rows = each.select("dimkey", "row.*")
    chained = running_max_and_next(
        rows, [spec.key], ["start_date", "dimkey"], "start_date", F.date_trunc("year", day_or_first("start_date")), "_start", "_next"
    )
    return conform(chained.withColumn("end_date", F.coalesce("_next", ts_ntz(open_end))), spec.dimension_schema())

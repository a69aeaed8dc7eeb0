"""Helpers shared by the sales jobs and reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name of frames with the same columns."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def at_once(steps: Iterable[Callable[[], Any]]) -> list:
    """Run steps that don't need each other at the same time, so that cores which
    one leaves idle serve the others. Returns their results in order; the first
    failure is raised once all have ended."""
    steps = [*map(inheritable_thread_target(SparkSession.active()), steps)]
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def per_table(feeds: dict[str, DataFrame], specs, fn: Callable[[DataFrame, object], DataFrame]) -> DataFrame:
    """Apply ``fn(changes, spec)`` to each change table and union the results,
    tagged with ``table_name``."""
    return union_all(fn(feeds[s.name], s).select(F.lit(s.table).alias("table_name"), "*") for s in specs)

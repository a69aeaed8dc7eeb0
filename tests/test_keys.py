"""Dense surrogate keys: gap-free, in order, independent of input order and
partitioning, offset by the stored maximum."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starload.operators.keys import max_key, with_rows_before, with_surrogate_key


def test_keys_are_dense_ordered_and_repeatable(spark):
    rnd = random.Random(3)
    # A third of the rows share one leading key, as a hot key would.
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 50), i) for i in range(2000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b int")
    want = {r: k + 101 for k, r in enumerate(sorted(rows))}
    for parts, n in ((1, 4), (7, 16), (3, 2)):
        keyed = with_surrogate_key(df.repartition(parts).orderBy(F.rand(parts)), "k", ["a", "b"], 100, n)
        got = {(r.a, r.b): r.k for r in keyed.collect()}
        assert got == want


def test_empty_input_and_max_key(spark):
    empty = spark.createDataFrame([], "a int")
    assert with_surrogate_key(empty, "k", ["a"]).count() == 0
    assert max_key(empty.withColumn("k", F.lit(1).cast("long")), "k") == 0


def test_rows_before_each_group(spark):
    sizes = {g: g % 5 + 1 for g in range(0, 3000, 7)}
    want, before = {}, 100
    for g, n in sizes.items():
        want[g], before = before, before + n
    groups = spark.createDataFrame(list(sizes.items()), "g long, n long").orderBy(F.rand(1))
    assert {r.g: r.b for r in with_rows_before(groups, "b", "g", "n", 100).collect()} == want

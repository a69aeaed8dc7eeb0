"""Skew-safe ranking and running totals against brute force on a table with
one hot group."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from starload.operators.ranking import running_total, top_k_per_group


def rows(seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(3000):
        group = 0 if i % 3 else rnd.randint(1, 40)  # group 0 holds two thirds of the rows
        if i % 97 == 5:
            group = None
        day = datetime.datetime(2020, 1, 1) + datetime.timedelta(days=rnd.randint(0, 60), seconds=rnd.randint(0, 5))
        value = rnd.choice([None, 1, 2, 5, 5, 9])
        out.append((group, i, day, value))
    return out


def test_running_total_matches_brute_force(spark):
    data = rows()
    df = spark.createDataFrame(data, "g int, id int, ts timestamp_ntz, v int")
    got = running_total(df, ["g"], ["ts", "id"], "v", F.to_date("ts"), "total", "n")
    got = {r.id: (r.total, r.n) for r in got.collect()}
    want = {}
    for g in {r[0] for r in data}:
        acc, n = None, 0
        for _, i, _, v in sorted((r for r in data if r[0] == g), key=lambda r: (r[2], r[1])):
            n += 1
            if v is not None:
                acc = v if acc is None else acc + v
            want[i] = (acc, n)
    assert got == want


def test_top_k_per_group_matches_brute_force(spark):
    data = rows(11)
    df = spark.createDataFrame(data, "g int, id int, ts timestamp_ntz, v int").fillna(0, ["v"])
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, salt=16)
    got = sorted(((r.g, r["rank"], r.id) for r in got.collect()), key=repr)
    want = []
    for g in {r[0] for r in data}:
        ranked = sorted((r for r in data if r[0] == g), key=lambda r: (-(r[3] or 0), r[1]))[:5]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ranked)]
    assert got == sorted(want, key=repr)

"""Placeholder versions in a stored load of made-up changes."""

from __future__ import annotations

from builders import feeds, lsn, ts
from starload.constants import OPEN_END
from starload.plans import load, placeholders


def keyed(df, key):
    return {r[key]: r for r in df.collect()}


def test_every_reference_finds_a_row_and_later_versions_close_it(spark, tmp_path):
    changes = feeds(
        spark,
        customer=[(1, 1, 2, 1, 1, "town", 5), (8, 1, 2, 1, 7, "port", 9)],
        product=[(1, 2, 2, 1, 9, 4, "5.00", 0)],
        # Customer 1 orders before its first version, customer 7 is not captured yet,
        # product 8 and supplier 4 are unknown, order 102 has no lines.
        order=[(2, 1, 2, 1, 100, 1, "5.00", 2), (2, 2, 2, 1, 101, 7, "5.00", 3), (2, 3, 2, 1, 102, 1, "5.00", 3)],
        item=[(2, 4, 2, 1, 500, 100, 9, "5.00", 1, 2), (2, 5, 2, 1, 501, 101, 8, "5.00", 1, 2)],
    )
    root, cuts = str(tmp_path), (lsn(5),)
    load.load_batch(spark, changes, root, 1, cuts)
    fact = keyed(load.stored_fact(spark, root), "factkey")
    for _ in range(2):  # the second run adds nothing
        added = {(r.entity, r.id): tuple(r)[2:] for r in placeholders.add_placeholders(spark, root, 1).collect()}
        assert {k: (v[0], v[1], str(v[2]), v[3]) for k, v in added.items()} == {
            ("customer", 1): (2, ts(2), str(ts(5)), 2),
            ("customer", 7): (3, ts(3), str(OPEN_END), 1),
            ("product", 8): (2, ts(3), str(OPEN_END), 1),
            ("supplier", 4): (1, ts(2), str(OPEN_END), 1),
        }
        assert load.stored_dimension(spark, root, "customer", 1).count() == 3
        filled = keyed(load.stored_fact(spark, root), "factkey")
        assert {k: (r.customerkey, r.productkey, r.supplierkey) for k, r in filled.items()} == {1: (2, 1, 1), 2: (3, 2, None), 3: (2, None, None)}
        same = [c for c in load.stored_fact(spark, root).columns if c not in ("customerkey", "productkey", "supplierkey")]
        assert all(filled[k][c] == fact[k][c] for k in fact for c in same)
    load.load_batch(spark, changes, root, 2, cuts)
    versions = keyed(load.stored_dimension(spark, root, "customer", 2).where("customer_id = 7"), "dimkey")
    assert {k: (r.city, r.start_date) for k, r in versions.items()} == {3: (None, ts(3)), 4: ("port", ts(9))}
    assert versions[3].end_date == ts(9)

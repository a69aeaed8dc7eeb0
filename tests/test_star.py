"""The star schema opens only the tables a query reads, and numbers fact rows
only for queries that use the key."""

from __future__ import annotations

import os

import pytest

from starload.plans import  sales
from starload.plans.sales import Star

CUSTOMER, PRODUCT, SUPPLIER = ("cdc_customer",), ("cdc_product",), ("cdc_supplier",)
ORDER, ITEM = ("cdc_order",), ("cdc_order_item",)


def test_fact_without_key_is_the_fact_but_for_its_key(spark, sf0001, monkeypatch):
    star = Star.from_folder(spark, sf0001)
    fact = star.fact()
    keys = sorted(r.factkey for r in fact.select("factkey").collect())
    assert keys == list(range(1, len(keys) + 1))

    def numbering(*_):
        raise AssertionError("fact rows were numbered")

    monkeypatch.setattr(sales, "with_surrogate_key", numbering)
    plain = star.fact_without_key()
    assert plain.count() == len(keys)
    assert fact.drop("factkey").exceptAll(plain).isEmpty()

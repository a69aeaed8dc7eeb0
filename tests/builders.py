"""Small change tables built row by row for tests.

All names, places and values here are made up for the tests.
"""

from __future__ import annotations

import datetime
import decimal

from starload.plans.sales import CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, SUPPLIER


def lsn(n: int) -> bytearray:
    """A 10-byte LSN whose order follows ``n``."""
    return bytearray(n.to_bytes(10, "big"))


def ts(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day, hours=hour)


def customer_rows(rows):
    """rows: (lsn_n, seq_n, operation, command_id, id, city, day) tuples."""
    out = []
    for lsn_n, seq_n, op, cmd, key, city, day in rows:
        stamp = None if day is None else (day if isinstance(day, datetime.datetime) else ts(day))
        out.append(
            (lsn(lsn_n), lsn(lsn_n * 100 + seq_n), op, bytearray(b"\x1f"), key, f"First{key}", "Last", city, "Land", None, stamp, cmd)
        )
    return out


def customers(spark, rows):
    return spark.createDataFrame(customer_rows(rows), CUSTOMER.change_schema())


def products(spark, rows):
    """rows: (lsn_n, seq_n, operation, command_id, id, supplier_id, price, day)."""
    out = []
    for lsn_n, seq_n, op, cmd, key, sup, price, day in rows:
        out.append(
            (lsn(lsn_n), lsn(lsn_n * 100 + seq_n), op, bytearray(b"\x1f"), key, f"Product{key}", sup,
             decimal.Decimal(price), "box", False, ts(day) if isinstance(day, (int, float)) else day, cmd)
        )
    return spark.createDataFrame(out, PRODUCT.change_schema())


def suppliers(spark, rows):
    """rows: (lsn_n, seq_n, operation, command_id, id, day)."""
    out = []
    for lsn_n, seq_n, op, cmd, key, day in rows:
        out.append(
            (lsn(lsn_n), lsn(lsn_n * 100 + seq_n), op, bytearray(b"\x1f"), key, f"Company{key}", None, None,
             "Town", "Land", None, None, ts(day) if isinstance(day, (int, float)) else day, cmd)
        )
    return spark.createDataFrame(out, SUPPLIER.change_schema())


def orders(spark, rows):
    """rows: (lsn_n, seq_n, operation, command_id, id, customer_id, total, day)."""
    out = []
    for lsn_n, seq_n, op, cmd, key, cust, total, day in rows:
        stamp = ts(day) if isinstance(day, (int, float)) else day
        out.append(
            (lsn(lsn_n), lsn(lsn_n * 100 + seq_n), op, bytearray(b"\x0f"), key, stamp, 1000 + key, cust,
             decimal.Decimal(total), stamp, cmd)
        )
    return spark.createDataFrame(out, ORDER.change_schema())


def items(spark, rows):
    """rows: (lsn_n, seq_n, operation, command_id, id, order_id, product_id, price, quantity, day)."""
    out = []
    for lsn_n, seq_n, op, cmd, key, order_id, prod, price, qty, day in rows:
        out.append(
            (lsn(lsn_n), lsn(lsn_n * 100 + seq_n), op, bytearray(b"\x0f"), key, order_id, prod,
             decimal.Decimal(price), qty, ts(day) if isinstance(day, (int, float)) else day, cmd)
        )
    return spark.createDataFrame(out, ORDER_ITEM.change_schema())


def feeds(spark, customer=(), product=(), supplier=(), order=(), item=()):
    return {
        "customer": customers(spark, customer),
        "product": products(spark, product),
        "supplier": suppliers(spark, supplier),
        "order": orders(spark, order),
        "order_item": items(spark, item),
    }


def counted(rows):
    """``rows``, and an accumulator of how many of them were read."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(pass_on, rows.schema), seen

"""Money arithmetic, kept in decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(23, 2)
SUM_TYPE = T.DecimalType(38, 2)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times the price charged on the line, as decimal(23,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast(T.DecimalType(10, 0)) * p).cast(AMOUNT_TYPE)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(38,2), 0 over no rows or only nulls."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)

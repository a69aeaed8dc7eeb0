"""starload: change-data-capture feeds to an analytics-ready star schema on Spark.

The package is a set of table-independent ``DataFrame -> DataFrame`` operators
(change compaction, type 2 dimensions, dense surrogate keys, point-in-time
lookups, a calendar, incremental fact loads, reconciliation) with a sales model
of customers, products, suppliers and orders declared on top.

Layout:

* ``starload.functions`` - column expressions (LSN text, calendar parts, money).
* ``starload.operators`` - the reusable operators.
* ``starload.sources``   - declared-schema reads, snapshot and partition writes, JDBC.
* ``starload.plans``     - the sales star schema, audits and reports built from the operators.
* ``starload.streaming`` - the same jobs driven by Structured Streaming.
"""

from starload.constants import CALENDAR_END, CALENDAR_START, OPEN_END

__all__ = ["CALENDAR_END", "CALENDAR_START", "OPEN_END"]

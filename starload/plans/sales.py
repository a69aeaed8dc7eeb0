"""The sales star schema: five captured tables, three type 2 dimensions, a
calendar and an order line fact.

Change tables: customer, supplier, product, order and order item. Staging
compacts each into batches; the customer, product and supplier dimensions
keep every version; the fact holds one row per inserted order line, with its
customer, product, supplier and date keys resolved as of the order's time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.constants import OP_INSERT
from starload.functions.money import AMOUNT_TYPE, line_amount
from starload.operators.calendar import date_dimension, date_lookup
from starload.operators.cdc import batch_of, compact_changes
from starload.operators.keys import with_rows_before, with_surrogate_key
from starload.operators.lookup import point_in_time
from starload.operators.scd import scd2_merge
from starload.plans.common import union_all
from starload.schema import EntitySpec, conform, empty
from starload.sources.storage import scratch_folder
from starload.sources.tables import table_scan, write_table

MONEY = T.DecimalType(12, 2)

CUSTOMER = EntitySpec(
    "customer",
    "cdc_customer",
    "customer_id",
    (
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("phone", T.StringType()),
    ),
)
SUPPLIER = EntitySpec(
    "supplier",
    "cdc_supplier",
    "supplier_id",
    (
        ("company_name", T.StringType()),
        ("contact_name", T.StringType()),
        ("contact_title", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("phone", T.StringType()),
        ("fax", T.StringType()),
    ),
)
PRODUCT = EntitySpec(
    "product",
    "cdc_product",
    "product_id",
    (
        ("product_name", T.StringType()),
        ("supplier_id", T.LongType()),
        ("unit_price", MONEY),
        ("package", T.StringType()),
        ("is_discontinued", T.BooleanType()),
    ),
)
ORDER = EntitySpec(
    "order",
    "cdc_order",
    "order_id",
    (
        ("order_date", T.TimestampNTZType()),
        ("order_number", T.IntegerType()),
        ("customer_id", T.LongType()),
        ("total_amount", MONEY),
    ),
)
ORDER_ITEM = EntitySpec(
    "order_item",
    "cdc_order_item",
    "order_item_id",
    (
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("unit_price", MONEY),
        ("quantity", T.IntegerType()),
    ),
)

ENTITIES = (CUSTOMER, SUPPLIER, PRODUCT, ORDER, ORDER_ITEM)
DIMENSIONS = (CUSTOMER, PRODUCT, SUPPLIER)
SPECS = {s.name: s for s in ENTITIES}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("factkey", T.LongType(), True),
        T.StructField("batch_id", T.IntegerType(), True),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("order_item_id", T.LongType(), True),
        T.StructField("order_number", T.IntegerType(), True),
        T.StructField("unit_price", MONEY, True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", AMOUNT_TYPE, True),
        T.StructField("total_amount", MONEY, True),
        T.StructField("datekey", T.StringType(), True),
        T.StructField("customerkey", T.LongType(), True),
        T.StructField("productkey", T.LongType(), True),
        T.StructField("supplierkey", T.LongType(), True),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

LINE_COLUMNS = [
    "order_id",
    "order_number",
    "customer_id",
    "total_amount",
    "last_modified",
    "order_item_id",
    "product_id",
    "unit_price",
    "quantity",
]


def read_changes(spark: SparkSession, folder: str, spec: EntitySpec, fmt: str = "parquet") -> DataFrame:
    """Read a change table ``<folder>/<table>.<fmt>`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{spec.table}.{fmt}"
    return spark.read.schema(spec.change_schema()).format(fmt).load(path)


def read_feeds(spark: SparkSession, folder: str, specs: Sequence[EntitySpec] = ENTITIES) -> dict[str, DataFrame]:
    """All change tables of ``folder``, by entity name."""
    return {s.name: read_changes(spark, folder, s) for s in specs}


class FolderFeeds(dict):
    """The change tables of ``folder`` by entity name, each opened on first
    use, so a query needs only the tables that it reads."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark, self.folder = spark, folder

    def __missing__(self, entity: str) -> DataFrame:
        self[entity] = read_changes(self.spark, self.folder, SPECS[entity])
        return self[entity]


def stage(changes: DataFrame, spec: EntitySpec, scope: str = "key") -> DataFrame:
    """Stage a change table as one batch (see :func:`compact_changes`)."""
    return compact_changes(changes, spec, scope)


def order_lines(orders: DataFrame, items: DataFrame, by_batch: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Inserted orders left-joined to their inserted lines.

    One row per line, or one row with null line columns for an order without
    lines; lines of orders not inserted here are not output. Carries the
    order's ``order_date`` and the columns ``carry`` beside the listed columns, and
    ``batch_id`` when ``by_batch``.
    """
    keys = ["batch_id", "order_id"] if by_batch else ["order_id"]
    o = orders.where(F.col("operation") == OP_INSERT).select(
        *keys, "order_number", "customer_id", "total_amount", "last_modified", "order_date", *carry
    )
    i = items.where(F.col("operation") == OP_INSERT).select(
        *keys, "order_item_id", "product_id", "unit_price", "quantity"
    )
    return o.join(i, keys, "left")


def supplied_products(dim_product: DataFrame, dim_supplier: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Product versions cut where their supplier's version changes, with
    ``columns`` (output name: column) of the supplier version, null where there is
    none. One lookup then finds both for an order line."""
    found = [F.col(source).alias(name) for name, source in columns.items()]
    none = [F.lit(None).alias(name) for name in columns]
    in_time = Window.partitionBy("supplier_id").orderBy("start_date", "end_date")
    periods = dim_supplier.where("start_date < end_date").select(
        F.col("supplier_id").alias("_supplier"),
        F.array(
            F.struct(F.col("start_date").alias("_from"), F.col("end_date").alias("_to"), *found),
            # The times without a version: before this one, and after the last.
            F.struct(F.lag("end_date").over(in_time).alias("_from"), F.col("start_date").alias("_to"), *none),
            F.when(
                F.lead("end_date").over(in_time).isNull(),
                F.struct(F.col("end_date").alias("_from"), F.lit(None).alias("_to"), *none),
            ),
        ).alias("_periods"),
    )
    periods = periods.select("_supplier", F.inline(F.filter("_periods", lambda p: p.isNotNull())))
    start, end = F.greatest("start_date", "_from"), F.least("end_date", "_to")
    meets = (F.col("supplier_id") == F.col("_supplier")) & (start < end)
    cut = dim_product.join(periods, meets, "left")
    return cut.withColumns({"start_date": start, "end_date": end}).drop("_supplier", "_from", "_to")


def resolve_keys(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
    calendar: DataFrame,
    ts: str = "last_modified",
    bounds: str = "half_open",
) -> DataFrame:
    """Add customerkey, datekey, productkey and supplierkey as of ``lines[ts]``.

    The supplier is the one named by the matched product version, at the
    same instant.
    """
    x = point_in_time(lines, dim_customer, "customer_id", ts, {"customerkey": "dimkey"}, bounds)
    if bounds == "half_open":
        return resolve_line_keys(x, dim_product, dim_supplier, calendar, ts)
    x = date_lookup(x, calendar, ts)
    x = point_in_time(
        x, dim_product, "product_id", ts, {"productkey": "dimkey", "_version_supplier": "supplier_id"}, bounds
    )
    x = point_in_time(x, dim_supplier, "_version_supplier", ts, {"supplierkey": "dimkey"}, bounds, dim_key="supplier_id")
    return x.drop("_version_supplier")


def resolve_line_keys(
    lines: DataFrame,
    dim_product: DataFrame,
    dim_supplier: DataFrame,
    calendar: DataFrame,
    ts: str = "last_modified",
    attributes: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Add productkey, supplierkey and datekey in one pass over the lines, with
    the versions' ``attributes`` (by entity, output name: column)."""
    more = attributes or {}
    supplier = {"supplierkey": "dimkey", **more.get("supplier", {})}
    versions = supplied_products(dim_product, dim_supplier, {f"_of_{name}": c for name, c in supplier.items()})
    columns = {"productkey": "dimkey", **more.get("product", {}), **{name: f"_of_{name}" for name in supplier}}
    return date_lookup(point_in_time(lines, versions, "product_id", ts, columns), calendar, ts)


def fact_rows(resolved: DataFrame, batch_id) -> DataFrame:
    """Project resolved lines to fact columns, with factkey if they have it."""
    return resolved.select(
        *[c for c in resolved.columns if c == "factkey"],
        F.lit(batch_id).cast("int").alias("batch_id") if not isinstance(batch_id, str) else F.col(batch_id),
        "order_id",
        "order_item_id",
        "order_number",
        "unit_price",
        "quantity",
        line_amount("quantity", "unit_price").alias("amount"),
        "total_amount",
        "datekey",
        "customerkey",
        "productkey",
        "supplierkey",
    )


def line_counts(inserted: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, _size): the number of order lines, 1 for an order without any."""
    lines = items.where(F.col("operation") == OP_INSERT).groupBy("order_id").agg(F.count("*").alias("_lines"))
    sizes = inserted.groupBy("order_id").agg(F.count("*").alias("_orders")).join(lines, "order_id", "left")
    return sizes.select("order_id", (F.col("_orders") * F.coalesce("_lines", F.lit(1))).alias("_size"))


def keyed_lines(
    orders: DataFrame,
    items: DataFrame,
    dims: Mapping[str, DataFrame],
    calendar: DataFrame,
    offset: int = 0,
    ts: str = "last_modified",
    attributes: Mapping[str, Mapping[str, str]] | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """The order lines of a stored batch with their dimension keys and a factkey
    from offset + 1 by (order_id, order_item_id nulls first).

    What belongs to an order is found before its lines join it: the customer, and
    how many lines come before it. So the lines themselves move only twice, to
    their order and to their product. ``orders`` and ``items`` are read twice.
    ``attributes`` is as for :func:`resolve_line_keys`. ``before`` (order_id,
    _before) gives the key before each order's first line if it is known already.
    """
    inserted = orders.where(F.col("operation") == OP_INSERT)
    if before is None:
        before = with_rows_before(line_counts(inserted, items), "_before", "order_id", "_size", offset)
    customer = {"customerkey": "dimkey", **(attributes or {}).get("customer", {})}
    x = point_in_time(inserted, dims["customer"], "customer_id", ts, customer)
    x = x.join(before, "order_id", "left")
    lines = order_lines(x, items, carry=[*customer, "_before"])
    # The other columns settle the order of lines that share an id.
    rest = [c for c in lines.columns if c not in ("order_id", "order_item_id")]
    place = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col("order_item_id").asc_nulls_first(), *rest))
    # Orders without an id come first.
    lines = lines.withColumn("factkey", F.coalesce("_before", F.lit(offset)) + place).drop("_before")
    return resolve_line_keys(lines, dims["product"], dims["supplier"], calendar, ts, attributes)


def stored_inserts(staged: DataFrame, spec: EntitySpec) -> DataFrame:
    """The staged inserts of an entity, written to a table of their own, so that
    reading them again does not stage them anew."""
    rows = staged.where(F.col("operation") == OP_INSERT).select("operation", spec.key, *spec.payload_names, "last_modified")
    path = scratch_folder(staged.sparkSession, spec.name)
    write_table(rows, path)
    return table_scan(staged.sparkSession, path, schema=rows.schema)


def number_fact(rows: DataFrame, offset: int) -> DataFrame:
    """factkey from offset + 1 by (batch_id, order_id, order_item_id nulls first)."""
    keyed = with_surrogate_key(
        rows,
        "factkey",
        [F.col("batch_id"), F.col("order_id"), F.col("order_item_id").asc_nulls_first()],
        offset,
    )
    return conform(keyed, FACT_SCHEMA)


@dataclass
class Star:
    """The star schema built in memory from change tables, batch after batch.

    ``cuts`` are ascending LSNs splitting the staged rows into consecutive
    batches (k cuts give k+1 batches); by default everything is one batch.
    Nothing is cached: numbered versions and order lines are backed by stored
    tables, so later steps re-read them instead of staging anew, and a session
    running many queries keeps no cache entries behind.
    """

    spark: SparkSession
    feeds: dict[str, DataFrame]
    cuts: Sequence = ()
    ts: str = "last_modified"
    bounds: str = "half_open"
    _staged: dict = field(default_factory=dict)
    _state: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cuts: Sequence = (), **kw) -> Star:
        return cls(spark, FolderFeeds(spark, folder), tuple(cuts), **kw)

    @property
    def n_batches(self) -> int:
        return len(self.cuts) + 1

    def staged(self, entity: str) -> DataFrame:
        """Staged rows of an entity over all batches, with ``batch_id``."""
        if entity not in self._staged:
            spec = SPECS[entity]
            self._staged[entity] = stage(self.feeds[entity], spec).withColumn("batch_id", batch_of(self.cuts))
        return self._staged[entity]

    def staged_batch(self, entity: str, b: int) -> DataFrame:
        return self.staged(entity).where(F.col("batch_id") == b).drop("batch_id")

    def calendar(self) -> DataFrame:
        if "calendar" not in self._state:
            self._state["calendar"] = date_dimension(self.spark)
        return self._state["calendar"]

    def _history(self, entity: str) -> list[DataFrame]:
        """The dimension after each batch, merged batch by batch."""
        key = ("history", entity)
        if key not in self._state:
            spec = SPECS[entity]
            dim = empty(self.spark, spec.dimension_schema())
            history = []
            for b in range(1, self.n_batches + 1):
                dim = scd2_merge(
                    dim, self.staged_batch(entity, b), spec, offset=0 if b == 1 else None, validate=False
                )
                history.append(dim)
            self._state[key] = history
        return self._state[key]

    def lines(self, b: int = 1) -> DataFrame:
        """The order lines of a batch."""
        return order_lines(self.staged_batch("order", b), self.staged_batch("order_item", b))

    def keyed_lines(self, b: int = 1, offset: int = 0, attributes=None) -> DataFrame:
        """The order lines of a batch with all keys (see :func:`keyed_lines`)."""
        orders, items = (stored_inserts(self.staged_batch(s.name, b), s) for s in (ORDER, ORDER_ITEM))
        dims = {s.name: self._history(s.name)[b - 1] for s in DIMENSIONS}
        return keyed_lines(orders, items, dims, self.calendar(), offset, self.ts, attributes)

    def _fact_rows(self, lines: DataFrame, b: int) -> DataFrame:
        dims = {s.name: self._history(s.name)[b - 1] for s in DIMENSIONS}
        resolved = resolve_keys(
            lines, dims["customer"], dims["product"], dims["supplier"], self.calendar(), self.ts, self.bounds
        )
        return fact_rows(resolved, b)

    def _load(self) -> None:
        if "fact" in self._state:
            return
        facts = []
        offset = 0
        for b in range(1, self.n_batches + 1):
            if self.bounds == "half_open":
                numbered = self.keyed_lines(b, offset)
                facts.append(conform(fact_rows(numbered, b), FACT_SCHEMA))
            else:
                numbered = number_fact(self._fact_rows(self.lines(b), b), offset)
                facts.append(numbered)
            if b < self.n_batches:
                offset = offset + numbered.count()
        self._state["fact"] = union_all(facts)

    def dimension(self, entity: str, after_batch: int | None = None) -> DataFrame:
        """A dimension after the given batch (default: the last)."""
        b = self.n_batches if after_batch is None else after_batch
        return self._history(entity)[b - 1]

    def fact(self) -> DataFrame:
        self._load()
        return self._state["fact"]

    def fact_without_key(self) -> DataFrame:
        """The fact without its ``factkey``, for queries that do not use it: no
        row of it is numbered or stored."""
        schema = T.StructType([f for f in FACT_SCHEMA.fields if f.name != "factkey"])
        return union_all(conform(self._fact_rows(self.lines(b), b), schema) for b in range(1, self.n_batches + 1))

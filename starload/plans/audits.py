"""Audits of the raw change tables: capture volume, transaction sizes, repeats,
stamp regressions, incomplete updates, no-op updates, dangling references,
text variants and late order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.constants import OP_AFTER, OP_BEFORE, OP_INSERT
from starload.functions.text import nfc_trim_lower
from starload.operators.quality import count_if
from starload.operators.ranking import previous_in_order, top_k_per_group
from starload.plans.common import union_all
from starload.operators.scd import current_versions
from starload.plans.replica import replica
from starload.plans.sales import CUSTOMER, ENTITIES, ORDER, ORDER_ITEM, PRODUCT, SUPPLIER, Star, read_feeds


def _tables(spark: SparkSession, folder: str, specs=ENTITIES, distinct: bool = False):
    feeds = read_feeds(spark, folder, specs)
    for s in specs:
        df = feeds[s.name]
        yield s, (df.distinct() if distinct else df)


def change_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows and distinct keys per table, business day and operation,
    repeated copies included."""
    rows = union_all(
        df.select(F.lit(s.table).alias("table_name"), F.to_date("last_modified").alias("day"), "operation", "id")
        for s, df in _tables(spark, folder)
    )
    return rows.groupBy("table_name", "day", "operation").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.countDistinct("id").cast("long").alias("n_keys")
    )


def transaction_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and transaction size (distinct rows), the number of such
    transactions and the largest number of keys among them."""
    per_txn = union_all(
        df.groupBy("start_lsn")
        .agg(F.count(F.lit(1)).alias("size"), F.countDistinct("id").alias("keys"))
        .select(F.lit(s.table).alias("table_name"), "size", "keys")
        for s, df in _tables(spark, folder, distinct=True)
    )
    return per_txn.groupBy("table_name", F.col("size").cast("long").alias("size")).agg(
        F.count(F.lit(1)).cast("long").alias("transactions"), F.max("keys").cast("long").alias("max_keys")
    )


def most_changed_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with most after images per table, ties to the smaller id."""
    per_key = union_all(
        df.where(F.col("operation") == OP_AFTER)
        .groupBy("id")
        .agg(F.count(F.lit(1)).cast("long").alias("updates"))
        .select(F.lit(s.table).alias("table_name"), "id", "updates")
        for s, df in _tables(spark, folder, distinct=True)
    )
    ranked = top_k_per_group(per_key, ["table_name"], [F.col("updates").desc(), F.col("id").asc()], k)
    return ranked.select("table_name", "rank", "id", "updates")


def duplicate_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows, rows delivered more than once and the
    number of extra copies. Rows are equal when every column is (nulls equal)."""

    def one(s, df):
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return groups.agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            count_if(F.col("_copies") > 1).cast("long").alias("repeated"),
        ).select(
            F.lit(s.table).alias("table_name"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            "distinct_rows",
            "repeated",
            (F.coalesce("n_rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"),
        )

    return union_all(one(s, df) for s, df in _tables(spark, folder))


def stamp_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and after images whose stamp is earlier than the key's previous
    such image in log order (start_lsn, seqval, operation)."""

    def one(s, df):
        rows = df.where(F.col("operation").isin(OP_INSERT, OP_AFTER) & F.col("last_modified").isNotNull())
        chunk = F.coalesce(F.substring(F.col("start_lsn"), 1, 4), F.lit(bytearray()))
        x = previous_in_order(rows, ["id"], ["start_lsn", "seqval", "operation"], ["last_modified"], chunk, "previous_")
        return x.where(F.col("last_modified") < F.col("previous_last_modified")).select(
            F.lit(s.table).alias("table_name"), "id", "start_lsn", "command_id", "last_modified", "previous_last_modified"
        )

    return union_all(one(s, df) for s, df in _tables(spark, folder, distinct=True))


def lone_before_images(spark: SparkSession, folder: str) -> DataFrame:
    """Before images without an after image of the same LSN, seqval and id."""

    def one(s, df):
        before = df.where(F.col("operation") == OP_BEFORE)
        after = df.where(F.col("operation") == OP_AFTER).select("start_lsn", "seqval", "id")
        return before.join(after, ["start_lsn", "seqval", "id"], "left_anti").select(
            F.lit(s.table).alias("table_name"), "start_lsn", "seqval", "command_id", "id"
        )

    return union_all(one(s, df) for s, df in _tables(spark, folder, distinct=True))


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: update pairs, pairs whose after image equals the before image
    in every payload column (nulls equal), and after images without a pair."""

    def one(s, df):
        keys = ["start_lsn", "seqval", "id"]
        before = df.where(F.col("operation") == OP_BEFORE).select(*keys, *[F.col(c).alias(f"_b_{c}") for c in s.payload_names])
        after = df.where(F.col("operation") == OP_AFTER).select(*keys, *s.payload_names)
        same = F.lit(True)
        for c in s.payload_names:
            same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        joined = after.join(before.withColumn("_p", F.lit(True)), keys, "left")
        counted = joined.agg(
            count_if(F.col("_p").isNotNull()).cast("long").alias("update_pairs"),
            count_if(F.col("_p").isNotNull() & same).cast("long").alias("noop_pairs"),
            count_if(F.col("_p").isNull()).cast("long").alias("lone_after"),
        )
        return counted.select(F.lit(s.table).alias("table_name"), "update_pairs", "noop_pairs", "lone_after")

    return union_all(one(s, df) for s, df in _tables(spark, folder, distinct=True))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference, how many referring keys name a key that never appears
    in the referenced change table, and how many such values there are."""
    feeds = read_feeds(spark, folder)

    def check(name, child, ref_col, parent):
        ids = feeds[parent].select(F.col("id").alias(ref_col)).distinct()
        refs = feeds[child].where(F.col(ref_col).isNotNull()).select("id", ref_col)
        missing = refs.join(ids, ref_col, "left_anti")
        return missing.agg(
            F.countDistinct("id").cast("long").alias("n_keys"), F.countDistinct(ref_col).cast("long").alias("references")
        ).select(F.lit(name).alias("check_name"), "n_keys", "references")

    return union_all(
        [
            check("order_customer", ORDER.name, "customer_id", CUSTOMER.name),
            check("line_order", ORDER_ITEM.name, "order_id", ORDER.name),
            check("line_product", ORDER_ITEM.name, "product_id", PRODUCT.name),
            check("product_supplier", PRODUCT.name, "supplier_id", SUPPLIER.name),
        ]
    )


def text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings equal after Unicode NFC, trimming outer white space
    and lower-casing. Rows are first counted per raw spelling, so the
    normalising UDF runs once per distinct spelling, not per row."""
    feeds = read_feeds(spark, folder, (CUSTOMER, SUPPLIER))
    raw = union_all(feeds[s.name].select("country") for s in (CUSTOMER, SUPPLIER)).where(F.col("country").isNotNull())
    spellings = raw.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    normed = spellings.withColumn("norm", nfc_trim_lower("country"))
    return normed.groupBy("norm").agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("_n").cast("long").alias("n_rows")
    ).where(F.col("spellings") > 1)


def late_line_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Lines inserted in another transaction than their order's insert, by how
    long after the order they were stamped."""
    feeds = read_feeds(spark, folder, (ORDER, ORDER_ITEM))
    orders = feeds[ORDER.name].distinct().where(F.col("operation") == OP_INSERT).select(
        F.col("id").alias("order_id"), F.col("start_lsn").alias("_o_lsn"), F.col("last_modified").alias("_o_ts")
    )
    lines = feeds[ORDER_ITEM.name].distinct().where(F.col("operation") == OP_INSERT).select(
        "order_id", "start_lsn", "last_modified"
    )
    x = lines.join(orders, "order_id").where(
        (F.col("start_lsn") != F.col("_o_lsn")) & F.col("last_modified").isNotNull() & F.col("_o_ts").isNotNull()
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("_o_ts"), F.col("last_modified"))
    hour = 3_600_000_000
    band = (
        F.when(delay < 0, F.lit("negative"))
        .when(delay < hour, F.lit("<1h"))
        .when(delay < 24 * hour, F.lit("1h-1d"))
        .when(delay < 7 * 24 * hour, F.lit("1d-7d"))
        .otherwise(F.lit(">=7d"))
    )
    return x.groupBy(band.alias("band")).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def disagreements(warehouse: DataFrame, source: DataFrame, key: str, columns: list[str], entity: str) -> DataFrame:
    """Keys on which two tables differ: (entity, id, kind, differing).

    ``kind`` is 'only_warehouse', 'only_source' or 'different'; ``differing`` names
    the columns that differ in any of the key's rows. Nulls are equal.
    """
    sides = [df.select(F.col(key).alias("id"), F.struct(*columns).alias(side)) for df, side in ((warehouse, "w"), (source, "s"))]
    unequal = [F.bool_or(~F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}"))).alias(f"_{i}") for i, c in enumerate(columns)]
    found = sides[0].join(sides[1], "id", "full").groupBy("id").agg(
        F.bool_or(F.col("w").isNull()).alias("no_w"), F.bool_or(F.col("s").isNull()).alias("no_s"), *unequal
    )
    names = F.concat_ws(",", *[F.when(F.col(f"_{i}"), F.lit(c)) for i, c in enumerate(columns)])
    kind = F.when(F.col("no_s"), "only_warehouse").when(F.col("no_w"), "only_source").when(names != "", "different")
    rows = found.select(F.lit(entity).alias("entity"), "id", kind.alias("kind"), F.when(kind == "different", names).alias("differing"))
    return rows.where("kind is not null")


def warehouse_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer, product, supplier and order line on which the loaded
    warehouse and the source's current rows disagree, with the columns."""
    star = Star.from_folder(spark, folder)
    found = [
        disagreements(current_versions(star.dimension(s.name)), replica(star.feeds[s.name], s), s.key, s.payload_names, s.name)
        for s in (CUSTOMER, PRODUCT, SUPPLIER)
    ]
    lines = star.lines().where(F.col("order_item_id").isNotNull())  # the fact's lines, before any key is looked up
    columns = ["order_id", "unit_price", "quantity"]
    return union_all([*found, disagreements(lines, replica(star.feeds["order_item"], ORDER_ITEM), ORDER_ITEM.key, columns, "order_item")])

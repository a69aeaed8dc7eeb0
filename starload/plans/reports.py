"""Reports over the star schema and the staged orders.

Each report reads the fact and the dimension versions it used, so attributes
are those in force when the order was placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.constants import OP_INSERT, OPEN_END
from starload.functions.dates import month_label, quarter_label
from starload.functions.money import SUM_TYPE, line_amount, money_sum
from starload.operators.calendar import date_lookup
from starload.operators.keys import with_surrogate_key
from starload.operators.lookup import point_in_time
from starload.operators.quality import count_if
from starload.operators.ranking import running_total, top_k_per_group
from starload.plans.sales import ORDER, Star, order_lines, read_changes
from starload.functions.dates import day_or_first, ts_ntz
from starload.sources.storage import scratch_folder
from starload.sources.tables import table_scan, write_table


ROWS_PER_TASK = 1_000_000  # baskets' products, or pairs of them, that one task compares or counts


def _with_day(fact: DataFrame, calendar: DataFrame, columns=("year", "month", "quarter", "isweekend", "date")) -> DataFrame:
    days = calendar.select(F.col("dimkey").alias("datekey"), *columns)
    return fact.join(F.broadcast(days), "datekey", "left")


def _version(dim: DataFrame, fact_key: str, columns: dict[str, str]) -> DataFrame:
    return dim.select(F.col("dimkey").alias(fact_key), *[F.col(src).alias(out) for out, src in columns.items()])


def _customer_lines(star: Star, columns: dict[str, str]) -> DataFrame:
    """Order lines with their amount and columns of the customer's version in
    force when the order was placed."""
    x = point_in_time(star.lines(), star.dimension("customer"), "customer_id", star.ts, columns)
    return x.withColumn("amount", line_amount("quantity", "unit_price"))


def revenue_by_quarter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per calendar quarter and the customer's country at
    order time; null quarter or country are groups of their own."""
    star = Star.from_folder(spark, folder)
    x = date_lookup(_customer_lines(star, {"country": "country"}), star.calendar(), star.ts)
    x = _with_day(x, star.calendar(), ("quarter",))
    return x.groupBy("quarter", "country").agg(
        money_sum("amount").alias("revenue"), F.count("order_item_id").cast("long").alias("lines")
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders and weekend flag for every calendar day from
    the first to the last day with fact rows, days without orders included."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("datekey").isNotNull())
    per_day = fact.groupBy("datekey").agg(
        F.sum("amount").alias("_rev"), F.countDistinct("order_id").alias("_orders")
    )
    days = star.calendar().select("date", F.col("dimkey").alias("datekey"), "isweekend").join(per_day, "datekey", "left")
    # One window over the calendar, which has a fixed number of days.
    sold, whole = F.when(F.col("_orders").isNotNull(), F.col("datekey")), Window.partitionBy()
    x = days.withColumn("_lo", F.min(sold).over(whole)).withColumn("_hi", F.max(sold).over(whole))
    x = x.where(F.col("datekey").between(F.col("_lo"), F.col("_hi")))
    return x.select(
        "date",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(SUM_TYPE).alias("revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
        "isweekend",
    )


def revenue_by_supplier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue per supplier version, naming the supplier as it stood
    when each order was placed."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("supplierkey").isNotNull() & F.col("datekey").isNotNull())
    per = _with_day(fact, star.calendar(), ("year",)).groupBy("year", "supplierkey").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines")
    )
    sup = _version(star.dimension("supplier"), "supplierkey", {"supplier_id": "supplier_id", "company_name": "company_name"})
    return per.join(sup, "supplierkey", "left").select(
        "year", "supplierkey", "supplier_id", "company_name", "revenue", "lines"
    )


def top_products_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per year; all versions of a
    product count together, ties go to the smaller product id."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("productkey").isNotNull() & F.col("datekey").isNotNull())
    x = _with_day(fact, star.calendar(), ("year",)).join(
        _version(star.dimension("product"), "productkey", {"product_id": "product_id"}), "productkey", "left"
    )
    per = x.groupBy("year", "product_id").agg(money_sum("amount").alias("revenue"))
    ranked = top_k_per_group(per, ["year"], [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("year", "rank", "product_id", "revenue")


def weekend_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, revenue, the part taken on Saturdays and Sundays and its
    share (null when revenue is 0)."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("datekey").isNotNull())
    x = _with_day(fact, star.calendar(), ("year", "month", "isweekend"))
    per = x.groupBy("year", "month").agg(
        money_sum("amount").alias("revenue"),
        money_sum(F.when(F.col("isweekend"), F.col("amount"))).alias("weekend_revenue"),
    )
    share = F.when(F.col("revenue") != 0, F.col("weekend_revenue").cast("double") / F.col("revenue").cast("double"))
    return per.select("year", "month", "revenue", "weekend_revenue", share.alias("share"))


def _order_amounts(star: Star) -> DataFrame:
    orders = star.staged_batch("order", 1).where(F.col("operation") == OP_INSERT)
    lines = (
        star.staged_batch("order_item", 1)
        .where(F.col("operation") == OP_INSERT)
        .groupBy("order_id")
        .agg(F.sum(line_amount("quantity", "unit_price")).alias("_amt"))
    )
    return orders.select("order_id", "customer_id", F.col("last_modified").alias("order_ts")).join(
        lines, "order_id", "left"
    ).withColumn("order_amount", F.coalesce(F.col("_amt"), F.lit(0)).cast(SUM_TYPE)).drop("_amt")


def customer_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each inserted order's amount with the customer's cumulative amount and
    order count up to and including it, in (order time, order id) order.

    The running sum is split by order day, so a customer with a large share
    of all orders is spread over one task per day rather than one task.
    """
    star = Star.from_folder(spark, folder)
    orders = _order_amounts(star)
    x = running_total(
        orders,
        ["customer_id"],
        ["order_ts", "order_id"],
        "order_amount",
        day_or_first(F.col("order_ts")),
        "running_amount",
        "order_count",
    )
    return x.select(
        "order_id",
        "customer_id",
        "order_ts",
        "order_amount",
        F.col("running_amount").cast(SUM_TYPE),
        F.col("order_count").cast("long"),
    )


def discontinued_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales of products that were discontinued when ordered."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("productkey").isNotNull() & F.col("datekey").isNotNull())
    prod = _version(star.dimension("product"), "productkey", {"product_id": "product_id", "_disc": "is_discontinued"})
    x = _with_day(fact.join(prod, "productkey").where(F.col("_disc")), star.calendar(), ("year",))
    return x.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("product_id").cast("long").alias("products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        money_sum("amount").alias("revenue"),
    )


def price_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines charged at a price other than the list price valid at order time,
    with the relative deviation (null when the list price is 0)."""
    star = Star.from_folder(spark, folder)
    fact = star.fact().where(F.col("order_item_id").isNotNull() & F.col("productkey").isNotNull())
    prod = _version(star.dimension("product"), "productkey", {"product_id": "product_id", "list_price": "unit_price"})
    x = fact.join(prod, "productkey").where(~F.col("unit_price").eqNullSafe(F.col("list_price")))
    dev = F.when(
        F.col("list_price") != 0,
        (F.col("unit_price").cast("double") - F.col("list_price").cast("double")) / F.col("list_price").cast("double"),
    )
    return x.select("factkey", "order_item_id", "product_id", "unit_price", "list_price", dev.alias("deviation"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and orders per quarter, grouped by the quarter of each
    customer's first order."""
    star = Star.from_folder(spark, folder)
    orders = star.staged_batch("order", 1).where(F.col("operation") == OP_INSERT)
    orders = orders.select("order_id", "customer_id", "last_modified", quarter_label(F.to_date("last_modified")).alias("quarter"))
    first = orders.groupBy("customer_id").agg(F.min("last_modified").alias("_first"))
    cohort = first.select("customer_id", quarter_label(F.to_date("_first")).alias("cohort"))
    return orders.join(cohort, "customer_id").groupBy("cohort", "quarter").agg(
        F.countDistinct("customer_id").cast("long").alias("customers"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def product_pairs(spark: SparkSession, folder: str, min_orders: int = 10) -> DataFrame:
    """Unordered pairs of products in at least ``min_orders`` baskets.

    A pair can only reach the threshold if each product does, so baskets are
    first cut to products in ``min_orders`` baskets or more (the a-priori
    rule), and only pairs of those are counted.
    """
    star = Star.from_folder(spark, folder)
    lines = order_lines(star.staged_batch("order", 1), star.staged_batch("order_item", 1))
    basket = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    path = scratch_folder(spark, "baskets")
    write_table(basket.join(frequent.select("product_id"), "product_id", "left_semi"), path)
    kept = table_scan(spark, path, schema=basket.schema)
    n = F.count("*")
    size = kept.groupBy("order_id").agg(n.alias("n"), (n * (n - 1) / 2).alias("pairs"))
    rows, pairs = size.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("pairs"), F.lit(0))).first()
    # As many tasks as the rows need, so that what one task holds does not grow.
    kept = kept.repartition(1 + int(rows) // ROWS_PER_TASK, "order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    found = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")
    found = found.repartition(1 + int(pairs) // ROWS_PER_TASK, "product_a", "product_b")
    return found.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("orders")).where(
        F.col("orders") >= min_orders
    )


def cancelled_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted orders per month of their order date: count and value."""
    changes = read_changes(spark, folder, ORDER).distinct()
    deletes = changes.where(F.col("operation") == 1)
    return deletes.groupBy(month_label("order_date").alias("month")).agg(
        F.countDistinct("id").cast("long").alias("orders"), money_sum("total_amount").alias("amount")
    )


def order_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Per updated order: number of after images, inserted and final header
    totals, their difference and whether the order was later deleted."""
    changes = read_changes(spark, folder, ORDER).distinct()
    op = F.col("operation")
    pos = F.struct("start_lsn", "seqval")
    per = changes.groupBy("id").agg(
        count_if(op == 4).alias("updates"),
        F.max(F.when(op == 2, F.struct(pos.alias("p"), F.col("total_amount").alias("t")))).alias("_ins"),
        F.max(F.when(op == 4, F.struct(pos.alias("p"), F.col("total_amount").alias("t")))).alias("_last"),
        F.max((op == 1).cast("int")).alias("_del"),
    )
    inserted = F.col("_ins.t")
    final = F.col("_last.t")
    return per.where(F.col("updates") > 0).select(
        F.col("id").alias("order_id"),
        F.col("updates").cast("long"),
        inserted.alias("inserted_total"),
        final.alias("final_total"),
        (final - inserted).cast("decimal(13,2)").alias("net_change"),
        (F.col("_del") == 1).alias("deleted"),
    )


def revenue_current_vs_historical_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country two ways: by the customer's country when ordering
    and by the customer's current country. Both columns have the same total."""
    star = Star.from_folder(spark, folder)
    lines = _customer_lines(star, {"_hist": "country", "_cid": "customer_id"}).where(F.col("order_item_id").isNotNull())
    current = star.dimension("customer").where(F.col("end_date") == ts_ntz(OPEN_END)).select(
        F.col("customer_id").alias("_cid"), F.col("country").alias("_curr")
    )
    x = lines.join(current, "_cid", "left")
    both = x.select("amount", "_hist", "_curr")
    h = both.select(F.col("_hist").alias("country"), F.col("amount").alias("_h"), F.lit(None).cast("decimal(23,2)").alias("_c"))
    c = both.select(F.col("_curr").alias("country"), F.lit(None).cast("decimal(23,2)").alias("_h"), F.col("amount").alias("_c"))
    return h.unionByName(c).groupBy("country").agg(
        money_sum("_h").alias("historical_revenue"), money_sum("_c").alias("current_revenue")
    )


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per month of inserted orders: exact order count and a HyperLogLog
    estimate of distinct customers (relative standard deviation ``rsd``)."""
    star = Star.from_folder(spark, folder)
    orders = star.staged_batch("order", 1).where(F.col("operation") == OP_INSERT)
    return orders.groupBy(month_label("last_modified").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per year: line count and approximate 50th, 90th and 99th percentiles of
    line amounts (rank error about 1/accuracy of the count)."""
    star = Star.from_folder(spark, folder)
    fact = star.fact_without_key().where(F.col("order_item_id").isNotNull() & F.col("datekey").isNotNull())
    x = _with_day(fact, star.calendar(), ("year",))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = x.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("lines"), q.alias("_q"))
    return per.select(
        "year", "lines", *[F.col("_q")[i].cast("decimal(23,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_products(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of inserted order lines.

    Counting per product is an aggregation with map-side combining, so even
    the hottest product costs one partial count per task; the counts are
    exact, which is within any allowed error.
    """
    star = Star.from_folder(spark, folder)
    lines = star.staged_batch("order_item", 1).where(F.col("operation") == OP_INSERT)
    n = lines.count()
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    return counts.where(F.col("est_lines") >= F.lit(support * n)).select("product_id", F.col("est_lines").cast("long"))


def _score(customers: DataFrame, value: str, name: str, n: int) -> DataFrame:
    """Add ``name``, 1 to 5, from the share of customers with a smaller ``value``.

    Customers are numbered in order over many tasks; a value's first number
    says how many are smaller, so equal values score the same.
    """
    numbered = with_surrogate_key(customers.select("customer_id", value), "_place", [value, "customer_id"])
    smaller = numbered.groupBy(value).agg((F.min("_place") - 1).alias("_smaller"))
    score = (F.floor(5 * F.col("_smaller") / n) + 1).cast("int").alias(name)
    return customers.join(smaller, value).select(*customers.columns, score)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordering customer's last order, orders and revenue, each scored from
    1 to 5 by the share of customers with a smaller value."""
    lines = Star.from_folder(spark, folder).lines().withColumn("amount", line_amount("quantity", "unit_price"))
    customers = lines.groupBy("customer_id").agg(
        F.max("last_modified").alias("last_order"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        money_sum("amount").alias("revenue"),
    )
    customers.write.parquet(path := scratch_folder(spark, "rfm"))
    customers = spark.read.schema(customers.schema).parquet(path)
    n = max(1, customers.count())
    for value, name in (("last_order", "recency"), ("orders", "frequency"), ("revenue", "monetary")):
        customers = _score(customers, value, name, n)
    return customers


def trade_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue from supplier countries to customer countries per year, with
    subtotals per supplier country (level 2), year (1) and overall (0). Null
    groups are rows of their own; the level tells them from subtotals."""
    star = Star.from_folder(spark, folder)
    x = star.fact_without_key().where(F.col("order_item_id").isNotNull())
    x = x.join(_version(star.dimension("supplier"), "supplierkey", {"supplier_country": "country"}), "supplierkey", "left")
    buyer = {"customer_country": "country", "customer_id": "customer_id"}
    x = x.join(_version(star.dimension("customer"), "customerkey", buyer), "customerkey", "left")
    groups = ["year", "supplier_country", "customer_country"]
    # One row per customer and group first: the subtotals then repeat few rows.
    x = _with_day(x, star.calendar(), ("year",)).groupBy(*groups, "customer_id").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n")
    )
    totals = x.groupingSets([groups[:k] for k in (3, 2, 1, 0)], *groups).agg(
        F.grouping_id().alias("left_out"),
        money_sum("amount").alias("revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
        F.countDistinct("customer_id").cast("long").alias("customers"),
    )
    level = (3 - F.bit_count("left_out")).cast("int").alias("level")
    return totals.select(level, *groups, "revenue", "lines", "customers")


SALES_FLAT_COLUMNS = [
    *["factkey", "order_id", "order_item_id", "order_number", "unit_price", "quantity", "amount", "date", "year", "quarter", "month"],
    *["customer_id", "customer_city", "customer_country", "product_id", "product_name", "package", "list_price"],
    *["supplier_id", "supplier_name", "supplier_country"],
]


def sales_flat(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The whole star as one wide table for reporting tools: each fact row with its
    day and its customer, product and supplier as they stood when ordering. It is
    written to ``path``, partitioned by year; a rerun replaces it."""
    star, path = Star.from_folder(spark, folder), path or scratch_folder(spark, "flat")
    # The lookups that find the keys bring the versions' attributes along.
    parties = {
        "customer": {"customer_city": "city", "customer_country": "country"},
        "product": {"product_name": "product_name", "package": "package", "list_price": "unit_price"},
        "supplier": {"supplier_id": "supplier_id", "supplier_name": "company_name", "supplier_country": "country"},
    }
    x = star.keyed_lines(attributes=parties).withColumn("amount", line_amount("quantity", "unit_price"))
    # An id is shown only with the version that it names.
    x = x.withColumns({f"{e}_id": F.when(F.col(f"{e}key").isNotNull(), F.col(f"{e}_id")) for e in ("customer", "product")})
    x = _with_day(x, star.calendar(), ("date", "year", "quarter", "month")).select(*SALES_FLAT_COLUMNS)
    write_table(x, path, partition_col="year")
    return table_scan(spark, path, schema=x.schema).select(*SALES_FLAT_COLUMNS)


def demand_forecast(spark: SparkSession, folder: str, months: int = 12, ahead: int = 3) -> DataFrame:
    """Each product's expected quantity in the ``ahead`` months after the last one
    with an order, and in the last ``ahead`` months as they would have been forecast.

    The forecast is the mean of the ``months`` months before the forecast period,
    or of those since the product's first sale. Months without a sale count as 0.
    """
    lines = Star.from_folder(spark, folder).lines()
    number = F.year("last_modified") * 12 + F.month("last_modified") - 1
    latest = lines.agg(F.max(number)).first()[0] or 0
    sold = lines.where("order_item_id is not null").groupBy("product_id", number.alias("m")).agg(F.sum("quantity").alias("quantity"))

    def mean_before(start: int) -> Column:
        recent = F.sum(F.when(F.col("m").between(start - months, start - 1), F.col("quantity")))
        return F.coalesce(recent, F.lit(0)) / F.least(F.lit(months), start - F.min("m"))

    def period(start: int, held_out: bool) -> list[Column]:
        """One entry for each month of the period; null if the product is new."""
        forecast = F.when(F.min("m") < start, mean_before(start))
        rows = []
        for m in range(start, start + ahead):
            demand = F.coalesce(F.sum(F.when(F.col("m") == m, F.col("quantity"))), F.lit(0)) if held_out else F.lit(None)
            day = F.make_date(F.lit(m // 12), F.lit(m % 12 + 1), F.lit(1))
            rows.append(F.struct(day.alias("month"), F.lit(held_out).alias("held_out"), demand.cast("long").alias("demand"), forecast.cast("double").alias("forecast")))
        return rows

    rows = F.array(*period(latest - ahead + 1, True), *period(latest + 1, False))
    return sold.groupBy("product_id").agg(rows.alias("rows")).select("product_id", F.inline("rows")).where("forecast is not null")

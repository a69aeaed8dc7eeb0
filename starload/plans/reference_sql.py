"""Reference SQL for DuckDB: what each query returns, stated as plain SQL over
the change tables registered as views under their table names.

Tests run these against the same Parquet files and compare with the Spark
jobs. The SQL reads every row in one process, so it states results, not a way
to compute them at scale. Each constant is one self-contained statement,
assembled from the shared steps below.
"""

from __future__ import annotations

from starload.plans.sales import CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, SUPPLIER, EntitySpec

OPEN_END_SQL = "TIMESTAMP '2030-12-30 00:00:00'"
CALENDAR_SQL = (
    "SELECT CAST(d AS DATE) AS date, strftime(d, '%Y%m%d') AS dimkey, "
    "year(d) || '-' || weekofyear(d) AS week, month(d) AS month, year(d) AS year, "
    "year(d) || '-' || quarter(d) AS quarter, strftime(d, '%a') AS dayofweek, "
    "dayofweek(d) IN (0, 6) AS isweekend "
    "FROM generate_series(TIMESTAMP '2012-06-01', TIMESTAMP '2030-12-30', INTERVAL 1 DAY) t(d)"
)


def _staged_columns(spec: EntitySpec) -> str:
    return ", ".join(["start_lsn", "command_id", "operation", f"id AS {spec.key}", *spec.payload_names, "last_modified"])


def staged_cte(spec: EntitySpec, source: str | None = None) -> str:
    """Key-scoped staging of one change table (or of ``source``, a query over it)."""
    source = source or spec.table
    return f"""
    SELECT {_staged_columns(spec)} FROM (
      SELECT * FROM (SELECT DISTINCT * FROM {source}) v
      WHERE operation BETWEEN 1 AND 4 AND last_modified IS NOT NULL AND last_modified < {OPEN_END_SQL}
      QUALIFY operation IN (1, 2)
        OR (operation = 4 AND row_number() OVER (
              PARTITION BY start_lsn, id, operation = 4 ORDER BY command_id DESC, seqval DESC) = 1)
    ) k"""


def dimension_cte(staged: str, spec: EntitySpec) -> str:
    """One-batch type 2 dimension over a staged CTE name."""
    payload = ", ".join(spec.payload_names)
    chain = f"PARTITION BY {spec.key} ORDER BY start_lsn, command_id, operation"
    return f"""
    SELECT dimkey, {spec.key}, {payload}, start_date,
           coalesce(lead(start_date) OVER ({chain}), {OPEN_END_SQL}) AS end_date
    FROM (
      SELECT *, max(last_modified) OVER ({chain} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_date
      FROM (
        SELECT *, row_number() OVER (ORDER BY operation, start_lsn, command_id, {spec.key}) AS dimkey
        FROM {staged} WHERE operation IN (2, 4)
      ) keyed
    ) chained"""


def _star_ctes(ts: str = "last_modified", closed: bool = False) -> str:
    end = "<=" if closed else "<"
    return f"""
    s_customer AS ({staged_cte(CUSTOMER)}),
    s_product AS ({staged_cte(PRODUCT)}),
    s_supplier AS ({staged_cte(SUPPLIER)}),
    s_order AS ({staged_cte(ORDER)}),
    s_item AS ({staged_cte(ORDER_ITEM)}),
    d_customer AS ({dimension_cte('s_customer', CUSTOMER)}),
    d_product AS ({dimension_cte('s_product', PRODUCT)}),
    d_supplier AS ({dimension_cte('s_supplier', SUPPLIER)}),
    d_date AS ({CALENDAR_SQL}),
    lines AS (
      SELECT o.order_id, o.order_number, o.customer_id, o.total_amount, o.last_modified, o.order_date,
             o.{ts} AS ts, i.order_item_id, i.product_id, i.unit_price, i.quantity
      FROM (SELECT * FROM s_order WHERE operation = 2) o
      LEFT JOIN (SELECT * FROM s_item WHERE operation = 2) i ON o.order_id = i.order_id
    ),
    resolved AS (
      SELECT l.*, c.dimkey AS customerkey, dd.dimkey AS datekey, p.dimkey AS productkey, s.dimkey AS supplierkey
      FROM lines l
      LEFT JOIN d_customer c ON c.customer_id = l.customer_id AND c.start_date <= l.ts AND l.ts {end} c.end_date
      LEFT JOIN d_date dd ON dd.date = CAST(l.ts AS DATE)
      LEFT JOIN d_product p ON p.product_id = l.product_id AND p.start_date <= l.ts AND l.ts {end} p.end_date
      LEFT JOIN d_supplier s ON s.supplier_id = p.supplier_id AND s.start_date <= l.ts AND l.ts {end} s.end_date
    ),
    fact AS (
      SELECT row_number() OVER (ORDER BY order_id, order_item_id NULLS FIRST, customerkey, productkey, supplierkey)
               AS factkey,
             1 AS batch_id, order_id, order_item_id, order_number, unit_price, quantity,
             CAST(quantity * unit_price AS DECIMAL(23, 2)) AS amount, total_amount, datekey,
             customerkey, productkey, supplierkey
      FROM resolved
    )"""


def _with_star(select: str, **kw) -> str:
    return f"WITH {_star_ctes(**kw)}\n{select}"


def _staged_select(spec: EntitySpec) -> str:
    return f"WITH s AS ({staged_cte(spec)}) SELECT * FROM s"


STAGE_CUSTOMER_SQL = _staged_select(CUSTOMER)
STAGE_PRODUCT_SQL = _staged_select(PRODUCT)
STAGE_SUPPLIER_SQL = _staged_select(SUPPLIER)
STAGE_ORDER_SQL = _staged_select(ORDER)
STAGE_ORDER_ITEM_SQL = _staged_select(ORDER_ITEM)

DIM_CUSTOMER_SQL = _with_star("SELECT * FROM d_customer")
DIM_PRODUCT_SQL = _with_star("SELECT * FROM d_product")
DIM_SUPPLIER_SQL = _with_star("SELECT * FROM d_supplier")

FACT_ORDER_ITEM_SQL = _with_star("SELECT * FROM fact")
FACT_BY_ORDER_DATE_SQL = _with_star("SELECT * FROM fact", ts="order_date")

ORDER_LINES_SQL = _with_star(
    "SELECT order_id, order_number, customer_id, total_amount, last_modified, order_item_id, product_id, "
    "unit_price, quantity FROM lines"
)

COMPACT_TRANSACTION_SCOPE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM cdc_customer),
m AS (SELECT start_lsn, max(operation) AS mo, max(command_id) AS mc FROM r GROUP BY start_lsn)
SELECT {_staged_columns(CUSTOMER)} FROM r JOIN m USING (start_lsn)
WHERE (operation IN (3, 4) AND operation = mo AND command_id = mc) OR operation NOT IN (3, 4)
"""

CDC_TXN_MAX_SQL = """
SELECT start_lsn, max(operation) AS max_operation, max(command_id) AS max_command, count(*) AS n_rows
FROM cdc_order_item GROUP BY start_lsn
"""

_TABLES = [(s.table, s) for s in (CUSTOMER, SUPPLIER, PRODUCT, ORDER, ORDER_ITEM)]

INVALID_CHANGE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, start_lsn, seqval, operation, command_id, id,
      CASE WHEN operation IS NULL OR operation NOT BETWEEN 1 AND 4 THEN 'bad_operation'
           WHEN last_modified IS NULL THEN 'null_last_modified'
           WHEN last_modified >= {OPEN_END_SQL} THEN 'past_sentinel' END AS reason
    FROM {t}
    WHERE operation IS NULL OR operation NOT BETWEEN 1 AND 4 OR last_modified IS NULL
       OR last_modified >= {OPEN_END_SQL}"""
    for t, _ in _TABLES
)

CONSUMED_LSNS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '0x' || lower(hex(start_lsn)) AS lsn_hex FROM ({staged_cte(s)}) x"
    for t, s in _TABLES
)

BATCH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.name}' AS entity,
      (SELECT count(*) FROM ({staged_cte(s)}) a) AS staged,
      (SELECT count(*) FROM ({staged_cte(s)}) a WHERE operation = 2) AS inserts,
      (SELECT count(*) FROM ({staged_cte(s)}) a WHERE operation = 4) AS updates,
      (SELECT count(*) FROM ({staged_cte(s)}) a WHERE operation = 1) AS deletes,
      (SELECT count(*) FROM {t} WHERE operation IS NULL OR operation NOT BETWEEN 1 AND 4
         OR last_modified IS NULL OR last_modified >= {OPEN_END_SQL}) AS quarantined"""
    for t, s in _TABLES
)

STAGED_PREVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
      SELECT '{s.name}' AS entity,
        CAST(row_number() OVER (ORDER BY start_lsn, command_id, operation, {s.key}) AS INTEGER) AS position,
        '0x' || lower(hex(start_lsn)) AS lsn_hex, command_id, operation, {s.key} AS id, last_modified
      FROM ({staged_cte(s)}) a) WHERE position <= 2"""
    for t, s in _TABLES
)

PENDING_CHANGES_SQL = f"""
WITH l AS (SELECT DISTINCT start_lsn FROM cdc_order_item),
cut AS (SELECT start_lsn AS cut FROM (
  SELECT start_lsn, row_number() OVER (ORDER BY start_lsn) AS k, count(*) OVER () AS n FROM l)
  WHERE k = (n + 1) // 2),
staged AS ({staged_cte(ORDER_ITEM, "(SELECT * FROM cdc_order_item WHERE start_lsn <= (SELECT cut FROM cut))")}),
consumed AS (SELECT DISTINCT start_lsn FROM staged)
SELECT * FROM cdc_order_item WHERE start_lsn NOT IN (SELECT start_lsn FROM consumed)
"""

SCD2_INTEGRITY_SQL = _with_star(
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS dimension, count(*) AS n_rows, count(DISTINCT {key}) AS natural_keys,
        count(*) FILTER (WHERE end_date = {OPEN_END_SQL}) AS open_rows,
        count(*) FILTER (WHERE start_date = end_date) AS empty_intervals,
        count(*) - count(DISTINCT dimkey) AS duplicate_dimkeys,
        (SELECT count(*) FROM (SELECT {key} FROM {d} GROUP BY {key}
           HAVING count(*) FILTER (WHERE end_date = {OPEN_END_SQL}) <> 1)) AS bad_open_keys,
        (SELECT count(*) FROM (SELECT end_date, lead(start_date) OVER (PARTITION BY {key} ORDER BY start_date, dimkey) AS nx
           FROM {d}) WHERE nx IS NOT NULL AND nx <> end_date) AS gaps_or_overlaps
      FROM {d}"""
        for name, key, d in (
            ("customer", "customer_id", "d_customer"),
            ("product", "product_id", "d_product"),
            ("supplier", "supplier_id", "d_supplier"),
        )
    )
)

CURRENT_CUSTOMERS_SQL = _with_star(f"SELECT * FROM d_customer WHERE end_date = {OPEN_END_SQL}")

CUSTOMER_AS_OF_SQL = _with_star(
    "SELECT * FROM d_customer WHERE start_date <= TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-01-01' < end_date"
)

PRODUCT_PRICE_HISTORY_SQL = _with_star(
    """SELECT product_id, any_value(unit_price) AS unit_price, min(start_date) AS valid_from,
         max(end_date) AS valid_to, count(*) AS versions
    FROM (
      SELECT *, sum(CASE WHEN prev_price IS NOT DISTINCT FROM unit_price AND rn > 1 THEN 0 ELSE 1 END)
               OVER (PARTITION BY product_id ORDER BY start_date, dimkey ROWS UNBOUNDED PRECEDING) AS run
      FROM (
        SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY start_date, dimkey) AS prev_price,
               row_number() OVER (PARTITION BY product_id ORDER BY start_date, dimkey) AS rn
        FROM d_product WHERE start_date <> end_date))
    GROUP BY product_id, run"""
)

CUSTOMER_COUNTRY_MOVES_SQL = _with_star(
    """SELECT customer_id, dimkey, prev AS from_country, country AS to_country, start_date AS moved_at
    FROM (SELECT *, lag(country) OVER w AS prev, row_number() OVER w AS rn FROM d_customer
          WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, dimkey))
    WHERE rn > 1 AND prev IS DISTINCT FROM country"""
)

CUSTOMER_SNAPSHOT_DIFF_SQL = _with_star(
    """SELECT a.customer_id,
         CASE WHEN b.customer_id IS NULL THEN 'added' ELSE 'changed' END AS change,
         b.dimkey AS dimkey_before, a.dimkey AS dimkey_after,
         CASE WHEN b.customer_id IS NULL THEN 'first_name,last_name,city,country,phone'
              ELSE concat_ws(',',
                CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
                CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
                CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
                CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
                CASE WHEN a.phone IS DISTINCT FROM b.phone THEN 'phone' END) END AS changed_columns
    FROM (SELECT * FROM d_customer WHERE start_date <= TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-01-01' < end_date) a
    LEFT JOIN (SELECT * FROM d_customer WHERE start_date <= TIMESTAMP '2019-01-01'
               AND TIMESTAMP '2019-01-01' < end_date) b USING (customer_id)
    WHERE b.customer_id IS NULL OR a.first_name IS DISTINCT FROM b.first_name
       OR a.last_name IS DISTINCT FROM b.last_name OR a.city IS DISTINCT FROM b.city
       OR a.country IS DISTINCT FROM b.country OR a.phone IS DISTINCT FROM b.phone"""
)

RECONCILE_ORDER_TOTALS_SQL = _with_star(
    """SELECT 1 AS batch_id, e AS expected, a AS actual, e - a AS difference, e = a AS ok FROM (
      SELECT (SELECT coalesce(sum(total_amount), 0) FROM s_order WHERE operation = 2) AS e,
             (SELECT coalesce(sum(amount), 0) FROM fact) AS a)"""
)

ORDER_TOTAL_MISMATCHES_SQL = _with_star(
    """SELECT order_id, total_amount, lines_amount, total_amount - lines_amount AS difference FROM (
      SELECT o.order_id, o.total_amount,
        coalesce((SELECT sum(quantity * unit_price) FROM s_item i WHERE i.operation = 2 AND i.order_id = o.order_id), 0)
          AS lines_amount
      FROM s_order o WHERE o.operation = 2)
    WHERE total_amount <> lines_amount"""
)

LATE_ORDER_LINES_SQL = _with_star(
    """SELECT 1 AS batch_id, count(*) AS late_lines, 0 AS order_in_earlier_batch, count(*) AS no_order
    FROM s_item i WHERE i.operation = 2
      AND NOT EXISTS (SELECT 1 FROM s_order o WHERE o.operation = 2 AND o.order_id = i.order_id)"""
)

UNRESOLVED_FACT_KEYS_SQL = _with_star(
    """SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE order_item_id IS NULL) AS no_line,
      count(*) FILTER (WHERE customerkey IS NULL) AS null_customerkey,
      count(*) FILTER (WHERE order_item_id IS NOT NULL AND productkey IS NULL) AS null_productkey,
      count(*) FILTER (WHERE order_item_id IS NOT NULL AND supplierkey IS NULL) AS null_supplierkey,
      count(*) FILTER (WHERE datekey IS NULL) AS null_datekey
    FROM fact GROUP BY batch_id"""
)


def _replica_sql(spec: EntitySpec) -> str:
    payload = ", ".join(spec.payload_names)
    return f"""
    SELECT id AS {spec.key}, {payload}, last_modified, start_lsn AS last_lsn FROM (
      SELECT * FROM (SELECT DISTINCT * FROM {spec.table}) WHERE operation IN (1, 2, 4)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1)
    WHERE operation <> 1"""


REPLICA_CUSTOMER_SQL = _replica_sql(CUSTOMER)
REPLICA_SUPPLIER_SQL = _replica_sql(SUPPLIER)
REPLICA_PRODUCT_SQL = _replica_sql(PRODUCT)
REPLICA_ORDER_SQL = _replica_sql(ORDER)
REPLICA_ORDER_ITEM_SQL = _replica_sql(ORDER_ITEM)

NET_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM cdc_order WHERE operation IN (1, 2, 4)),
f AS (SELECT id, arg_min(operation, (start_lsn, seqval, operation)) AS first_op FROM r GROUP BY id),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_lsn DESC, seqval DESC, operation DESC) = 1)
SELECT l.start_lsn,
  CASE WHEN l.operation = 1 THEN 1 WHEN f.first_op = 2 THEN 2 ELSE 4 END AS operation,
  l.id AS order_id, {", ".join("l." + c for c in ORDER.payload_names)}, l.last_modified
FROM l JOIN f USING (id)
WHERE NOT (l.operation = 1 AND f.first_op = 2)
"""

_ALL = "\nUNION ALL\n".join

CHANGE_VOLUME_BY_DAY_SQL = f"""
SELECT table_name, day, operation, count(*) AS n_rows, count(DISTINCT id) AS n_keys FROM (
  {_ALL(f"SELECT '{t}' AS table_name, CAST(last_modified AS DATE) AS day, operation, id FROM {t}" for t, _ in _TABLES)})
GROUP BY table_name, day, operation
"""

TRANSACTION_SIZES_SQL = f"""
SELECT table_name, size, count(*) AS transactions, max(keys) AS max_keys FROM (
  {_ALL(f"SELECT '{t}' AS table_name, count(*) AS size, count(DISTINCT id) AS keys FROM (SELECT DISTINCT * FROM {t}) GROUP BY start_lsn" for t, _ in _TABLES)})
GROUP BY table_name, size
"""

MOST_CHANGED_KEYS_SQL = f"""
SELECT table_name, CAST(rank AS INTEGER) AS rank, id, updates FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updates DESC, id) AS rank FROM (
    {_ALL(f"SELECT '{t}' AS table_name, id, count(*) AS updates FROM (SELECT DISTINCT * FROM {t}) WHERE operation = 4 GROUP BY id" for t, _ in _TABLES)}))
WHERE rank <= 10
"""

DUPLICATE_CHANGE_ROWS_SQL = _ALL(
    f"""SELECT '{t}' AS table_name, sum(c) AS n_rows, count(*) AS distinct_rows,
      count(*) FILTER (WHERE c > 1) AS repeated, sum(c) - count(*) AS extra_copies
    FROM (SELECT count(*) AS c FROM {t} GROUP BY {", ".join(f.name for f in s.change_schema().fields)})"""
    for t, s in _TABLES
)

STAMP_REGRESSIONS_SQL = _ALL(
    f"""SELECT '{t}' AS table_name, id, start_lsn, command_id, last_modified, prev AS previous_last_modified FROM (
      SELECT *, lag(last_modified) OVER (PARTITION BY id ORDER BY start_lsn, seqval, operation) AS prev
      FROM (SELECT DISTINCT * FROM {t}) WHERE operation IN (2, 4) AND last_modified IS NOT NULL)
    WHERE last_modified < prev"""
    for t, _ in _TABLES
)

LONE_BEFORE_IMAGES_SQL = _ALL(
    f"""SELECT '{t}' AS table_name, start_lsn, seqval, command_id, id FROM (SELECT DISTINCT * FROM {t}) b
    WHERE operation = 3 AND NOT EXISTS (
      SELECT 1 FROM {t} a WHERE a.operation = 4 AND a.start_lsn = b.start_lsn AND a.seqval = b.seqval AND a.id = b.id)"""
    for t, _ in _TABLES
)

NOOP_UPDATES_SQL = _ALL(
    f"""SELECT '{t}' AS table_name,
      count(*) FILTER (WHERE b.id IS NOT NULL) AS update_pairs,
      count(*) FILTER (WHERE b.id IS NOT NULL AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in s.payload_names)})
        AS noop_pairs,
      count(*) FILTER (WHERE b.id IS NULL) AS lone_after
    FROM (SELECT DISTINCT * FROM {t} WHERE operation = 4) a
    LEFT JOIN (SELECT DISTINCT * FROM {t} WHERE operation = 3) b
      ON a.start_lsn = b.start_lsn AND a.seqval = b.seqval AND a.id = b.id"""
    for t, s in _TABLES
)

ORPHAN_REFERENCES_SQL = _ALL(
    f"""SELECT '{name}' AS check_name, count(DISTINCT id) AS n_keys, count(DISTINCT {col}) AS "references"
    FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"""
    for name, child, col, parent in (
        ("order_customer", "cdc_order", "customer_id", "cdc_customer"),
        ("line_order", "cdc_order_item", "order_id", "cdc_order"),
        ("line_product", "cdc_order_item", "product_id", "cdc_product"),
        ("product_supplier", "cdc_product", "supplier_id", "cdc_supplier"),
    )
)

LATE_LINE_DELAYS_SQL = """
WITH o AS (SELECT DISTINCT id, start_lsn, last_modified FROM (SELECT DISTINCT * FROM cdc_order) WHERE operation = 2),
l AS (SELECT * FROM (SELECT DISTINCT * FROM cdc_order_item) WHERE operation = 2),
d AS (SELECT epoch_us(l.last_modified) - epoch_us(o.last_modified) AS us
      FROM l JOIN o ON l.order_id = o.id
      WHERE l.start_lsn <> o.start_lsn AND l.last_modified IS NOT NULL AND o.last_modified IS NOT NULL)
SELECT CASE WHEN us < 0 THEN 'negative' WHEN us < 3600000000 THEN '<1h' WHEN us < 86400000000 THEN '1h-1d'
            WHEN us < 604800000000 THEN '1d-7d' ELSE '>=7d' END AS band, count(*) AS lines
FROM d GROUP BY band
"""

REVENUE_BY_QUARTER_COUNTRY_SQL = _with_star(
    """SELECT dd.quarter, c.country, coalesce(sum(f.amount), 0) AS revenue, count(f.order_item_id) AS lines
    FROM fact f LEFT JOIN d_date dd ON dd.dimkey = f.datekey LEFT JOIN d_customer c ON c.dimkey = f.customerkey
    GROUP BY dd.quarter, c.country"""
)

DAILY_REVENUE_SQL = _with_star(
    """SELECT dd.date, coalesce(sum(f.amount), 0) AS revenue, count(DISTINCT f.order_id) AS orders, dd.isweekend
    FROM d_date dd LEFT JOIN fact f ON f.datekey = dd.dimkey
    WHERE dd.dimkey BETWEEN (SELECT min(datekey) FROM fact) AND (SELECT max(datekey) FROM fact)
    GROUP BY dd.date, dd.isweekend"""
)

REVENUE_BY_SUPPLIER_YEAR_SQL = _with_star(
    """SELECT dd.year, f.supplierkey, s.supplier_id, s.company_name, sum(f.amount) AS revenue, count(*) AS lines
    FROM fact f JOIN d_date dd ON dd.dimkey = f.datekey JOIN d_supplier s ON s.dimkey = f.supplierkey
    GROUP BY dd.year, f.supplierkey, s.supplier_id, s.company_name"""
)

TOP_PRODUCTS_BY_YEAR_SQL = _with_star(
    """SELECT year, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM (
      SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_id) AS rank FROM (
        SELECT dd.year, p.product_id, sum(f.amount) AS revenue
        FROM fact f JOIN d_date dd ON dd.dimkey = f.datekey JOIN d_product p ON p.dimkey = f.productkey
        GROUP BY dd.year, p.product_id))
    WHERE rank <= 10"""
)

WEEKEND_SHARE_BY_MONTH_SQL = _with_star(
    """SELECT year, month, revenue, weekend_revenue,
      CASE WHEN revenue <> 0 THEN CAST(weekend_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS share FROM (
      SELECT dd.year, dd.month, coalesce(sum(f.amount), 0) AS revenue,
             coalesce(sum(f.amount) FILTER (WHERE dd.isweekend), 0) AS weekend_revenue
      FROM fact f JOIN d_date dd ON dd.dimkey = f.datekey GROUP BY dd.year, dd.month)"""
)

CUSTOMER_RUNNING_REVENUE_SQL = _with_star(
    """SELECT order_id, customer_id, order_ts, order_amount,
      sum(order_amount) OVER w AS running_amount, count(*) OVER w AS order_count
    FROM (
      SELECT o.order_id, o.customer_id, o.last_modified AS order_ts,
        coalesce((SELECT sum(quantity * unit_price) FROM s_item i WHERE i.operation = 2 AND i.order_id = o.order_id), 0)
          AS order_amount
      FROM s_order o WHERE o.operation = 2)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id ROWS UNBOUNDED PRECEDING)"""
)

DISCONTINUED_PRODUCT_SALES_SQL = _with_star(
    """SELECT dd.year, count(*) AS lines, count(DISTINCT p.product_id) AS products, sum(f.quantity) AS quantity,
      sum(f.amount) AS revenue
    FROM fact f JOIN d_product p ON p.dimkey = f.productkey JOIN d_date dd ON dd.dimkey = f.datekey
    WHERE p.is_discontinued GROUP BY dd.year"""
)

PRICE_DEVIATION_SQL = _with_star(
    """SELECT f.factkey, f.order_item_id, p.product_id, f.unit_price, p.unit_price AS list_price,
      CASE WHEN p.unit_price <> 0 THEN (CAST(f.unit_price AS DOUBLE) - CAST(p.unit_price AS DOUBLE))
        / CAST(p.unit_price AS DOUBLE) END AS deviation
    FROM fact f JOIN d_product p ON p.dimkey = f.productkey
    WHERE f.order_item_id IS NOT NULL AND f.unit_price IS DISTINCT FROM p.unit_price"""
)

CUSTOMER_COHORTS_SQL = _with_star(
    """SELECT c.cohort, o.quarter, count(DISTINCT o.customer_id) AS customers, count(*) AS orders
    FROM (SELECT customer_id, year(last_modified) || '-' || quarter(last_modified) AS quarter
          FROM s_order WHERE operation = 2) o
    JOIN (SELECT customer_id, year(min(last_modified)) || '-' || quarter(min(last_modified)) AS cohort
          FROM s_order WHERE operation = 2 GROUP BY customer_id) c USING (customer_id)
    GROUP BY c.cohort, o.quarter"""
)

PRODUCT_PAIRS_SQL = _with_star(
    """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL) a
    JOIN (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL) b
      ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 10"""
)

CANCELLED_ORDERS_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT id) AS orders, coalesce(sum(total_amount), 0) AS amount
FROM (SELECT DISTINCT * FROM cdc_order) WHERE operation = 1 GROUP BY month
"""

ORDER_ADJUSTMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM cdc_order)
SELECT id AS order_id, count(*) FILTER (WHERE operation = 4) AS updates,
  arg_max(total_amount, (start_lsn, seqval)) FILTER (WHERE operation = 2) AS inserted_total,
  arg_max(total_amount, (start_lsn, seqval)) FILTER (WHERE operation = 4) AS final_total,
  arg_max(total_amount, (start_lsn, seqval)) FILTER (WHERE operation = 4)
    - arg_max(total_amount, (start_lsn, seqval)) FILTER (WHERE operation = 2) AS net_change,
  bool_or(operation = 1) AS deleted
FROM r GROUP BY id HAVING count(*) FILTER (WHERE operation = 4) > 0
"""

REVENUE_CURRENT_VS_HISTORICAL_COUNTRY_SQL = _with_star(
    f"""SELECT country, coalesce(sum(h), 0) AS historical_revenue, coalesce(sum(c), 0) AS current_revenue FROM (
      SELECT hist AS country, amount AS h, NULL AS c FROM x
      UNION ALL SELECT curr AS country, NULL AS h, amount AS c FROM x)
    GROUP BY country""".replace(
        "FROM x",
        f"""FROM (SELECT f.amount, v.country AS hist, o.country AS curr FROM fact f
          LEFT JOIN d_customer v ON v.dimkey = f.customerkey
          LEFT JOIN (SELECT customer_id, country FROM d_customer WHERE end_date = {OPEN_END_SQL}) o
            ON o.customer_id = v.customer_id
          WHERE f.order_item_id IS NOT NULL) x""",
    )
)

FACT_CLOSED_BOUNDS_SQL = _with_star("SELECT * FROM fact", closed=True)

CUSTOMER_RFM_SQL = _with_star(
    """SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency,
      CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
      CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary
    FROM (SELECT customer_id, max(last_modified) AS last_order, count(DISTINCT order_id) AS orders,
            coalesce(sum(quantity * unit_price), 0) AS revenue FROM lines GROUP BY customer_id) c"""
)

TRADE_FLOWS_SQL = _with_star(
    """SELECT 3 - bit_count(grouping_id(year, supplier_country, customer_country)) AS level,
      year, supplier_country, customer_country, coalesce(sum(amount), 0) AS revenue, count(dimkey) AS lines,
      count(DISTINCT customer_id) AS customers
    FROM (SELECT d.year, s.country AS supplier_country, c.country AS customer_country, c.customer_id, f.amount, 1 AS dimkey
          FROM fact f LEFT JOIN d_date d ON d.dimkey = f.datekey LEFT JOIN d_supplier s ON s.dimkey = f.supplierkey
          LEFT JOIN d_customer c ON c.dimkey = f.customerkey WHERE f.order_item_id IS NOT NULL) x
    GROUP BY GROUPING SETS ((year, supplier_country, customer_country), (year, supplier_country), (year), ())"""
)


SALES_FLAT_SQL = _with_star(
    """SELECT factkey, order_id, order_item_id, order_number, f.unit_price, quantity, amount, d.date, d.year, d.quarter, d.month,
      c.customer_id, c.city AS customer_city, c.country AS customer_country, p.product_id, p.product_name, p.package,
      p.unit_price AS list_price, s.supplier_id, s.company_name AS supplier_name, s.country AS supplier_country
    FROM fact f LEFT JOIN d_date d ON d.dimkey = f.datekey LEFT JOIN d_customer c ON c.dimkey = f.customerkey
    LEFT JOIN d_product p ON p.dimkey = f.productkey LEFT JOIN d_supplier s ON s.dimkey = f.supplierkey"""
)

ERASE_DELETED_CUSTOMERS_SQL = _with_star(
    """SELECT dimkey, d.customer_id, CASE WHEN NOT erased THEN first_name END AS first_name,
      CASE WHEN NOT erased THEN last_name END AS last_name, CASE WHEN NOT erased THEN city END AS city, country,
      CASE WHEN NOT erased THEN phone END AS phone, start_date, end_date, erased
    FROM d_customer d JOIN (
      SELECT id, arg_max(operation, (start_lsn, seqval, operation)) = 1 AS erased
      FROM cdc_customer WHERE operation IN (1, 2, 4) GROUP BY id) e ON e.id = d.customer_id"""
)


PLACEHOLDER_MEMBERS_SQL = _with_star(
    f"""SELECT r.entity, r.id, any_value(m.top) + row_number() OVER (PARTITION BY r.entity ORDER BY r.id) AS dimkey,
      min(r.ts) AS start_date, coalesce(any_value(v.first), {OPEN_END_SQL}) AS end_date, count(*) AS fact_rows
    FROM (
      SELECT 'customer' AS entity, customer_id AS id, ts FROM resolved WHERE customerkey IS NULL
      UNION ALL SELECT 'product', product_id, ts FROM resolved WHERE productkey IS NULL
      UNION ALL SELECT 'supplier', p.supplier_id, ts FROM resolved x JOIN d_product p ON p.dimkey = x.productkey WHERE supplierkey IS NULL) r
    LEFT JOIN (
      SELECT 'customer' AS entity, customer_id AS id, min(start_date) AS first FROM d_customer GROUP BY 2
      UNION ALL SELECT 'product', product_id, min(start_date) FROM d_product GROUP BY 2
      UNION ALL SELECT 'supplier', supplier_id, min(start_date) FROM d_supplier GROUP BY 2) v ON v.entity = r.entity AND v.id = r.id
    JOIN (
      SELECT 'customer' AS entity, coalesce(max(dimkey), 0) AS top FROM d_customer
      UNION ALL SELECT 'product', coalesce(max(dimkey), 0) FROM d_product
      UNION ALL SELECT 'supplier', coalesce(max(dimkey), 0) FROM d_supplier) m ON m.entity = r.entity
    WHERE r.id IS NOT NULL GROUP BY r.entity, r.id"""
)


def _drift_sql(entity: str, warehouse: str, spec: EntitySpec, columns: list[str]) -> str:
    flags = ", ".join(f"CASE WHEN bool_or(w.{c} IS DISTINCT FROM s.{c}) THEN '{c}' END" for c in columns)
    return f"""SELECT * FROM (
      SELECT '{entity}' AS entity, coalesce(w.{spec.key}, s.{spec.key}) AS id,
        CASE WHEN bool_or(s.{spec.key} IS NULL) THEN 'only_warehouse' WHEN bool_or(w.{spec.key} IS NULL) THEN 'only_source'
             WHEN concat_ws(',', {flags}) <> '' THEN 'different' END AS kind,
        CASE WHEN kind = 'different' THEN concat_ws(',', {flags}) END AS differing
      FROM ({warehouse}) w FULL JOIN ({_replica_sql(spec)}) s ON w.{spec.key} = s.{spec.key} GROUP BY 2)
    WHERE kind IS NOT NULL"""


WAREHOUSE_DRIFT_SQL = _with_star(
    _ALL(
        [_drift_sql(s.name, f"SELECT * FROM d_{s.name} WHERE end_date = {OPEN_END_SQL}", s, s.payload_names) for s in (CUSTOMER, PRODUCT, SUPPLIER)]
        + [_drift_sql("order_item", "SELECT * FROM fact WHERE order_item_id IS NOT NULL", ORDER_ITEM, ["order_id", "unit_price", "quantity"])]
    )
)

CALENDAR_REFERENCE_SQL = CALENDAR_SQL

REFERENCE_SQL = {
    "stage_customer": STAGE_CUSTOMER_SQL,
    "stage_product": STAGE_PRODUCT_SQL,
    "stage_supplier": STAGE_SUPPLIER_SQL,
    "stage_order": STAGE_ORDER_SQL,
    "stage_order_item": STAGE_ORDER_ITEM_SQL,
    "compact_transaction_scope": COMPACT_TRANSACTION_SCOPE_SQL,
    "cdc_txn_max": CDC_TXN_MAX_SQL,
    "invalid_change_rows": INVALID_CHANGE_ROWS_SQL,
    "consumed_lsns": CONSUMED_LSNS_SQL,
    "pending_changes": PENDING_CHANGES_SQL,
    "batch_counts": BATCH_COUNTS_SQL,
    "staged_preview": STAGED_PREVIEW_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "scd2_integrity": SCD2_INTEGRITY_SQL,
    "current_customers": CURRENT_CUSTOMERS_SQL,
    "customer_as_of": CUSTOMER_AS_OF_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "customer_country_moves": CUSTOMER_COUNTRY_MOVES_SQL,
    "customer_snapshot_diff": CUSTOMER_SNAPSHOT_DIFF_SQL,
    "replica_customer": REPLICA_CUSTOMER_SQL,
    "replica_supplier": REPLICA_SUPPLIER_SQL,
    "replica_product": REPLICA_PRODUCT_SQL,
    "replica_order": REPLICA_ORDER_SQL,
    "replica_order_item": REPLICA_ORDER_ITEM_SQL,
    "net_changes": NET_CHANGES_SQL,
    "change_volume_by_day": CHANGE_VOLUME_BY_DAY_SQL,
    "transaction_sizes": TRANSACTION_SIZES_SQL,
    "most_changed_keys": MOST_CHANGED_KEYS_SQL,
    "duplicate_change_rows": DUPLICATE_CHANGE_ROWS_SQL,
    "stamp_regressions": STAMP_REGRESSIONS_SQL,
    "lone_before_images": LONE_BEFORE_IMAGES_SQL,
    "noop_updates": NOOP_UPDATES_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "late_line_delays": LATE_LINE_DELAYS_SQL,
    "revenue_by_quarter_country": REVENUE_BY_QUARTER_COUNTRY_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "revenue_by_supplier_year": REVENUE_BY_SUPPLIER_YEAR_SQL,
    "top_products_by_year": TOP_PRODUCTS_BY_YEAR_SQL,
    "weekend_share_by_month": WEEKEND_SHARE_BY_MONTH_SQL,
    "customer_running_revenue": CUSTOMER_RUNNING_REVENUE_SQL,
    "discontinued_product_sales": DISCONTINUED_PRODUCT_SALES_SQL,
    "price_deviation": PRICE_DEVIATION_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "cancelled_orders_by_month": CANCELLED_ORDERS_BY_MONTH_SQL,
    "order_adjustments": ORDER_ADJUSTMENTS_SQL,
    "revenue_current_vs_historical_country": REVENUE_CURRENT_VS_HISTORICAL_COUNTRY_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "trade_flows": TRADE_FLOWS_SQL,
    "sales_flat": SALES_FLAT_SQL,
    "placeholder_members": PLACEHOLDER_MEMBERS_SQL,
    "erase_deleted_customers": ERASE_DELETED_CUSTOMERS_SQL,
    "warehouse_drift": WAREHOUSE_DRIFT_SQL,
}

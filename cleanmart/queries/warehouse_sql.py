"""DuckDB SQL equivalents of the queries in ``queries.warehouse``."""

from cleanmart.queries.shared_sql import code, try_cast_numeric

_VALIDATED_ORDERS = """(
    SELECT *, CASE origen WHEN 'WEB' THEN 1 WHEN 'CATALOG' THEN 2 ELSE 0 END AS sucursal_id,
        CAST(strftime(order_ts, '%Y%m%d') AS BIGINT) AS date_id,
        CAST(inv AS DECIMAL(20, 0)) AS invoice_num, TRY_CAST(qty AS INT) AS quantity,
        CASE
            WHEN source_id IS NULL THEN 'no_source_id'
            WHEN order_ts IS NULL THEN 'no_date'
            WHEN length(pcode) > 50 OR length(category) > 50 OR length(custnum) > 255
                THEN 'too_long'
            WHEN qty IS NOT NULL AND quantity IS NULL THEN 'quantity_range'
        END AS reject_reason
    FROM staged_orders
)"""
_ACCEPTED_ORDERS = f"(SELECT * FROM {_VALIDATED_ORDERS} WHERE reject_reason IS NULL)"
_MASTER = f"""(
    SELECT {code("raw_pcode")} AS product_id,
        IF(length(raw_descrip) <= 255, raw_descrip, NULL) AS description,
        {try_cast_numeric("raw_price", "DECIMAL(10, 2)")} AS price,
        {try_cast_numeric("raw_cost", "DECIMAL(10, 2)")} AS cost,
        IF(length(raw_supplier) <= 100, raw_supplier, NULL) AS supplier
    FROM product_master QUALIFY row_no = min(row_no) OVER (PARTITION BY {code("raw_pcode")})
)"""
_CHANNELS = (
    "(FROM (VALUES (1, 'Web'), (2, 'Catálogo')) channels(sucursal_id, sucursal_name))"
)


def _primary_key_violations(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        CAST({column} AS VARCHAR) AS bad_value, 'primary_key' AS violation, count(*) AS row_count
    FROM {table} GROUP BY {column} HAVING {column} IS NULL OR count(*) > 1"""


def _foreign_key_violations(column: str, parent_table: str, key: str) -> str:
    return f"""
    SELECT 'dw_facts', '{column}', CAST(f.{column} AS VARCHAR), 'foreign_key', count(*)
    FROM dw_facts f ANTI JOIN {parent_table} p ON p.{key} = f.{column}
    WHERE f.{column} IS NOT NULL GROUP BY f.{column}"""


INIT_WAREHOUSE = f"""
SELECT sucursal_id, sucursal_name, count(id) AS fact_count
FROM {_CHANNELS} LEFT JOIN dw_facts USING (sucursal_id) GROUP BY ALL
"""

CONFORM_TO_SCHEMA = f"""
SELECT id, c.reject_reason, a.sucursal_id, a.date_id, a.invoice_num, a.quantity
FROM {_VALIDATED_ORDERS} c LEFT JOIN {_ACCEPTED_ORDERS} a USING (id)
"""

LOAD_DIM_DATE = f"""
SELECT date_id, full_date, year, month, month_name, month_short, day, day_of_week, day_name,
    quarter, is_weekend
FROM dw_dates
UNION ALL
SELECT DISTINCT date_id, CAST(order_ts AS DATE), CAST(year(order_ts) AS INT),
    CAST(month(order_ts) AS INT), monthname(order_ts), strftime(order_ts, '%b'),
    CAST(day(order_ts) AS INT), CAST(isodow(order_ts) AS INT), dayname(order_ts),
    CAST(quarter(order_ts) AS INT), isodow(order_ts) >= 6
FROM {_ACCEPTED_ORDERS} ANTI JOIN dw_dates USING (date_id)
"""

LOAD_DIM_PRODUCTS = f"""
SELECT product_id, category, description, price, cost, supplier FROM dw_products
UNION ALL
SELECT product_id, category, description, price, cost, supplier
FROM (
    SELECT pcode AS product_id, category FROM {_ACCEPTED_ORDERS} WHERE pcode IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY pcode)
) ANTI JOIN dw_products USING (product_id) LEFT JOIN {_MASTER} USING (product_id)
"""

LOAD_DIM_CUSTOMERS = f"""
SELECT customer_id, customer_name FROM dw_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM dw_customers)
    + row_number() OVER (ORDER BY min(id)), custnum
FROM {_ACCEPTED_ORDERS} ANTI JOIN dw_customers ON customer_name = custnum
WHERE custnum IS NOT NULL GROUP BY custnum
"""

LOAD_WAREHOUSE = f"""
SELECT id, transaction_id, customer_id, invoice_num, date_id, product_pcode, sucursal_id, quantity,
    source_id
FROM dw_facts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dw_facts) + row_number() OVER (ORDER BY id), id,
    customer_id, invoice_num, date_id, pcode, sucursal_id, quantity, source_id
FROM (
    SELECT * FROM {_ACCEPTED_ORDERS} ANTI JOIN dw_facts USING (sucursal_id, source_id)
    QUALIFY id = min(id) OVER (PARTITION BY sucursal_id, source_id)
) LEFT JOIN (
    SELECT customer_name, min(customer_id) AS customer_id FROM ({LOAD_DIM_CUSTOMERS}) GROUP BY ALL
) ON customer_name = custnum
"""

_TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {snapshot_table}) AS rows_before,
        (SELECT count(*) FROM ({load_query})) AS rows_after"""
    for table, snapshot_table, load_query in [
        ("dim_date", "dw_dates", LOAD_DIM_DATE),
        ("dim_products", "dw_products", LOAD_DIM_PRODUCTS),
        ("dim_customers", "dw_customers", LOAD_DIM_CUSTOMERS),
        ("fact_orders", "dw_facts", LOAD_WAREHOUSE),
    ]
)

RESUME_WAREHOUSE_LOAD = f"""
SELECT table_name, rows_before,
    IF(table_name = 'fact_orders', rows_before, rows_after) AS rows_at_stop, rows_after,
    CAST(0 AS BIGINT) AS added_by_rerun
FROM ({_TABLE_ROW_COUNTS})
"""

PUBLISH_WAREHOUSE_TO_DATABASE = f"""
SELECT table_name, rows_before AS sent_before_load, rows_after - rows_before AS sent_after_load,
    rows_after AS stored_rows
FROM ({_TABLE_ROW_COUNTS} UNION ALL SELECT 'dim_sucursal', 0, 2)
"""

APPEND_NEW = f"""
SELECT transaction_id, invoice_num, date_id, product_pcode, sucursal_id, quantity, false AS is_new
FROM dw_facts
UNION ALL
SELECT id, invoice_num, date_id, pcode, sucursal_id, quantity, true
FROM {_ACCEPTED_ORDERS} a ANTI JOIN dw_facts f ON f.transaction_id = a.id
"""

BACKFILL_PRODUCT_ATTRIBUTES = f"""
SELECT product_id, category, coalesce(p.description, m.description) AS description,
    coalesce(p.price, m.price) AS price, coalesce(p.cost, m.cost) AS cost,
    coalesce(p.supplier, m.supplier) AS supplier
FROM dw_products p LEFT JOIN {_MASTER} m USING (product_id)
"""

CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        _primary_key_violations("dw_facts", "id"),
        _primary_key_violations("dw_dates", "date_id"),
        _primary_key_violations("dw_products", "product_id"),
        _primary_key_violations("dw_customers", "customer_id"),
        _foreign_key_violations("date_id", "dw_dates", "date_id"),
        _foreign_key_violations("product_pcode", "dw_products", "product_id"),
        _foreign_key_violations("customer_id", "dw_customers", "customer_id"),
        _foreign_key_violations("sucursal_id", _CHANNELS, "sucursal_id"),
    ]
)

RECONCILE_STAGED_WITH_STORED = f"""
WITH staged AS (
    SELECT sucursal_id, source_id, count(*) AS copies,
        first([CAST(invoice_num AS VARCHAR), pcode, CAST(date_id AS VARCHAR),
            CAST(qty AS VARCHAR)] ORDER BY id) AS content
    FROM {_VALIDATED_ORDERS} WHERE source_id IS NOT NULL GROUP BY sucursal_id, source_id
), stored AS (
    SELECT sucursal_id, source_id, count(*) AS copies,
        first([CAST(invoice_num AS VARCHAR), product_pcode, CAST(date_id AS VARCHAR),
            CAST(quantity AS VARCHAR)] ORDER BY id) AS content
    FROM dw_facts WHERE source_id IS NOT NULL AND sucursal_id IS NOT NULL
    GROUP BY sucursal_id, source_id
)
SELECT sucursal_id, source_id, coalesce(a.copies, 0) AS staged_rows,
    coalesce(b.copies, 0) AS stored_rows,
    CASE
        WHEN b.copies IS NULL THEN 'staged_only'
        WHEN a.copies IS NULL THEN 'stored_only'
        WHEN a.content IS NOT DISTINCT FROM b.content THEN 'same'
        ELSE 'changed'
    END AS status
FROM staged a FULL JOIN stored b USING (sucursal_id, source_id)
"""

AUDIT_POSITION_KEYS = f"""
SELECT id, sucursal_id, source_id, IF(position_stored, 'skipped', 'loaded_twice') AS problem
FROM (
    SELECT *, EXISTS (FROM dw_facts f WHERE f.transaction_id = a.id) AS position_stored,
        EXISTS (
            FROM dw_facts f WHERE f.sucursal_id = a.sucursal_id AND f.source_id = a.source_id
        ) AS line_stored
    FROM {_ACCEPTED_ORDERS} a
) WHERE position_stored != line_stored
"""

SALES_BY_MONTH = f"""
SELECT year, month, sucursal_name, category, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, CAST(sum(quantity) AS BIGINT) AS units,
    sum(CAST(quantity AS DECIMAL(20, 0)) * price) AS revenue
FROM dw_facts
LEFT JOIN dw_dates USING (date_id)
LEFT JOIN {_CHANNELS} USING (sucursal_id)
LEFT JOIN dw_products ON product_id = product_pcode
GROUP BY year, month, sucursal_name, category
"""

PRODUCT_MARGINS = """
SELECT product_id, supplier, count(id) AS line_count, count(DISTINCT invoice_num) AS invoice_count,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    units * CAST(price AS DECIMAL(38, 2)) AS revenue,
    units * CAST(price - cost AS DECIMAL(38, 2)) AS margin
FROM dw_products LEFT JOIN dw_facts ON product_id = product_pcode
GROUP BY product_id, supplier, price, cost
"""

COMPACT_FACT_TABLE = """
SELECT id, transaction_id, customer_id, invoice_num, date_id, product_pcode, sucursal_id, quantity,
    source_id, CAST(floor(date_id / 10000) AS BIGINT) AS order_year
FROM dw_facts
"""

REPAIR_WAREHOUSE = f"""
WITH checked AS (
    SELECT *,
        IF(date_id BETWEEN 10101 AND 99991231,
            CAST(try_strptime(printf('%08d', date_id), '%Y%m%d') AS DATE), NULL) AS real_day,
        CASE
            WHEN sucursal_id NOT IN (1, 2) THEN 'unknown_channel'
            WHEN customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM dw_customers)
                THEN 'unknown_customer'
            WHEN date_id IS NOT NULL AND real_day IS NULL
                AND date_id NOT IN (SELECT date_id FROM dw_dates) THEN 'bad_date'
            WHEN length(product_pcode) > 50
                AND product_pcode NOT IN (SELECT product_id FROM dw_products) THEN 'too_long'
        END AS reason
    FROM dw_facts
), judged AS (
    SELECT *, coalesce(reason, IF(
        sucursal_id IS NOT NULL AND source_id IS NOT NULL
            AND id > min(id) OVER (PARTITION BY sucursal_id, source_id, reason),
        'loaded_twice', 'kept')) AS outcome
    FROM checked
), products AS (
    SELECT product_id, price, supplier FROM dw_products
    UNION ALL
    SELECT product_id, price, supplier FROM {_MASTER} ANTI JOIN dw_products USING (product_id)
)
SELECT id, outcome,
    IF(outcome = 'kept', IF(d.date_id IS NULL, real_day, d.full_date), NULL) AS full_date,
    price, supplier
FROM judged f
LEFT JOIN dw_dates d ON d.date_id = f.date_id
LEFT JOIN products ON product_id = product_pcode AND outcome = 'kept'
"""

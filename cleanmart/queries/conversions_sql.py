"""DuckDB reference SQL for ``queries.conversions``."""

from cleanmart.queries.shared_sql import (
    catalog_timestamp,
    number,
    timestamp,
    web_timestamp,
    try_cast_bigint,
)

COERCE_NUMBERS = f"""
SELECT row_no, {try_cast_bigint("raw_id")} AS source_id, {try_cast_bigint("raw_inv")} AS inv,
    {number("raw_qty")} AS qty_number, {try_cast_bigint("raw_qty")} AS qty,
    {try_cast_bigint("raw_custnum")} AS custnum
FROM catalog_orders
"""

PARSE_CATALOG_DATES = f"""
SELECT row_no, {catalog_timestamp("raw_date")} AS order_ts FROM catalog_orders
"""

PARSE_WEB_DATES = f"""
SELECT row_no, {web_timestamp("raw_catalog")} AS order_ts FROM web_orders
"""

PARSE_INFERRED_DATES = f"""
WITH readings AS (
    SELECT row_no, received_at, unnest([1, 2, 3, 4, 5, 6]) AS preference,
        unnest(['mdy_time', 'dmy_time', 'ymd_time', 'mdy', 'dmy', 'ymd']) AS layout,
        unnest([
            {timestamp("raw_catalog", "%m/%d/%Y %H:%M:%S")},
            {timestamp("raw_catalog", "%d/%m/%Y %H:%M:%S")},
            {timestamp("raw_catalog", "%Y-%m-%d %H:%M:%S")},
            {timestamp("raw_catalog", "%m/%d/%Y")},
            {timestamp("raw_catalog", "%d/%m/%Y")},
            {timestamp("raw_catalog", "%Y-%m-%d")}
        ]) AS order_ts
    FROM web_orders
), chosen AS (
    SELECT received_at, first(layout ORDER BY row_no, preference) AS layout
    FROM readings WHERE order_ts IS NOT NULL GROUP BY received_at
)
SELECT w.row_no, c.layout, r.order_ts
FROM web_orders w
LEFT JOIN chosen c USING (received_at)
LEFT JOIN readings r ON r.row_no = w.row_no AND r.layout = c.layout
"""

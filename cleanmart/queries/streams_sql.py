"""DuckDB SQL batch queries that reproduce the final results of ``queries.streams``."""

from cleanmart.queries.files_sql import READ_ORDER_FILES
from cleanmart.queries.shared_sql import (
    BOTH_FEEDS,
    RAW_FIELDS,
    code,
    strip_whitespace,
    try_cast_bigint,
)

STREAM_INGEST_ORDER_FILES = f"""
SELECT feed, file_name, {RAW_FIELDS} FROM ({READ_ORDER_FILES}) WHERE well_formed
"""

STREAM_DEDUP_ORDERS = f"""
SELECT row_no, {RAW_FIELDS}, received_at FROM catalog_orders
QUALIFY row_number() OVER (
    PARTITION BY raw_inv, raw_date, raw_catalog, raw_pcode, raw_qty, raw_custnum
    ORDER BY received_at, row_no
) = 1
"""

STREAM_CATEGORY_MODES = f"""
WITH orders AS (
    SELECT {code("raw_pcode")} AS pcode, {strip_whitespace("upper(raw_catalog)")} AS label
    FROM catalog_orders WHERE raw_pcode IS NOT NULL
), modes AS (
    SELECT pcode, label AS category, count(*) AS label_rows FROM orders WHERE label IS NOT NULL
    GROUP BY pcode, label
    QUALIFY row_number() OVER (PARTITION BY pcode ORDER BY label_rows DESC, label) = 1
)
SELECT pcode, count(*) AS row_count, count(*) - count(label) AS null_count, category,
    coalesce(label_rows, 0) AS category_count
FROM orders LEFT JOIN modes USING (pcode) GROUP BY pcode, category, label_rows
"""

STREAM_FEED_QUALITY = f"""
SELECT feed, CAST(received_at AS DATE) AS received_day, count(*) AS row_count,
    count(*) FILTER (list_count([{RAW_FIELDS}]) < 7) AS incomplete_rows,
    count(*) FILTER (date_text IS NOT NULL AND order_ts IS NULL) AS bad_dates,
    count(*) FILTER (code_text IS NOT NULL AND known IS NULL) AS unknown_codes,
    CAST(max(CAST(received_at AS DATE) - CAST(order_ts AS DATE)) AS INT) AS max_delay_days
FROM {BOTH_FEEDS}
LEFT JOIN (SELECT DISTINCT {code("raw_pcode")} AS known FROM product_master)
    ON known = {code("code_text")}
GROUP BY feed, received_day
"""

STREAM_ENRICH_CUSTOMERS = f"""
SELECT row_no, customer_number, coalesce(name, CAST(customer_number AS VARCHAR)) AS customer,
    name IS NOT NULL AS matched
FROM (SELECT row_no, {try_cast_bigint("raw_custnum")} AS customer_number FROM catalog_orders)
LEFT JOIN (
    SELECT {try_cast_bigint("raw_inv")} AS customer_number, arg_min(raw_custnum, row_no) AS name
    FROM web_orders WHERE raw_custnum IS NOT NULL GROUP BY customer_number
) USING (customer_number)
"""

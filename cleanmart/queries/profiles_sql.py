"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.profiles``."""

from cleanmart.queries.shared_sql import (
    BOTH_FEEDS,
    RAW_FIELDS,
    catalog_timestamp,
    number,
    strip_whitespace,
    web_timestamp,
    try_cast_bigint,
)
from cleanmart.sources.datasets import INTEGRATED_ORDERS

_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, field_value, row_no
    FROM {table} UNPIVOT INCLUDE NULLS (field_value FOR column_name IN (COLUMNS('^raw_')))"""
    for table in ("catalog_orders", "web_orders", "product_master")
)
_STATISTICS = """count(number) AS number_count, avg(number) AS mean, var_samp(number) AS variance,
    stddev_samp(number) AS stddev, min(number) AS min_value, quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value"""


def _fields_where(condition: str) -> str:
    name_exprs = (
        f"IF({condition.replace('@', name)}, '{name}', NULL)"
        for name in RAW_FIELDS.split(", ")
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


PROFILE_FEEDS = f"""
WITH cells AS (SELECT *, {number("field_value")} AS number FROM ({_CELLS})),
tops AS (
    SELECT table_name, column_name, field_value AS top_value, count(*) AS top_rows
    FROM cells WHERE field_value IS NOT NULL GROUP BY table_name, column_name, field_value
    QUALIFY row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY top_rows DESC, min(row_no)
    ) = 1
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(field_value) AS null_count,
    count(DISTINCT field_value) AS distinct_count, top_value, coalesce(top_rows, 0) AS top_count,
    {_STATISTICS}
FROM cells LEFT JOIN tops USING (table_name, column_name)
GROUP BY table_name, column_name, top_value, top_rows
"""

INFER_COLUMN_TYPES = f"""
SELECT table_name, column_name, count(field_value) AS filled_count,
    count({try_cast_bigint("field_value")}) AS whole_count, count({number("field_value")}) AS number_count,
    count({web_timestamp("field_value")}) AS web_date_count,
    count({catalog_timestamp("field_value")}) AS catalog_date_count,
    CASE filled_count
        WHEN 0 THEN 'string' WHEN whole_count THEN 'bigint' WHEN number_count THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM ({_CELLS}) GROUP BY table_name, column_name
"""

VALUE_COUNTS = f"""
SELECT table_name, column_name, field_value, count(*) AS row_count, min(row_no) AS first_row_no,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY row_count DESC, first_row_no
    ) AS frequency_rank
FROM ({_CELLS})
WHERE field_value IS NOT NULL AND CASE table_name
    WHEN 'catalog_orders' THEN column_name IN ('raw_catalog', 'raw_pcode', 'raw_qty', 'raw_custnum')
    WHEN 'web_orders' THEN column_name IN ('raw_date', 'raw_pcode', 'raw_custnum')
END
GROUP BY table_name, column_name, field_value
"""

FILTER_MISSING = f"""
SELECT feed, row_no, raw_id, {_fields_where("@ IS NULL")} AS null_columns,
    {_fields_where(strip_whitespace("@") + " = ''")} AS blank_columns
FROM {BOTH_FEEDS} WHERE null_columns != '' OR blank_columns != ''
"""

PREVIEW = f"""
SELECT feed, row_no, {RAW_FIELDS} FROM {BOTH_FEEDS}
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY row_no) <= 5
"""

FIND_CONFLICTS = f"""
WITH orders AS (
    SELECT feed, row_no, {try_cast_bigint("raw_inv")} AS inv,
        IF(feed = 'web', raw_custnum, CAST({try_cast_bigint("raw_custnum")} AS VARCHAR)) AS customer
    FROM {BOTH_FEEDS}
)
SELECT feed, inv, customer, count(*) AS row_count, min(row_no) AS first_row_no,
    count(*) OVER (PARTITION BY feed, inv) AS customer_count
FROM orders WHERE inv IS NOT NULL AND customer IS NOT NULL
GROUP BY feed, inv, customer QUALIFY customer_count > 1
"""

PROFILE_SCHEMA = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS filled_count
    FROM staged_orders"""
    for name, data_type in map(str.split, INTEGRATED_ORDERS.split(","))
)

DESCRIBE_NUMERIC = f"""
SELECT column_name, {_STATISTICS}
FROM (SELECT CAST(COLUMNS(['id', 'inv', 'qty', 'source_id']) AS DOUBLE) FROM staged_orders)
UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

DESCRIBE_CATEGORICAL = """
WITH counts AS (
    SELECT column_name, field_value, count(*) AS copies
    FROM staged_orders
    UNPIVOT INCLUDE NULLS (field_value FOR column_name IN (pcode, category, custnum, origen))
    GROUP BY ALL
)
SELECT column_name, CAST(sum(copies) AS BIGINT) AS row_count,
    max(IF(field_value IS NULL, copies, 0)) AS null_count, count(field_value) AS distinct_count,
    first(field_value ORDER BY field_value IS NULL, copies DESC, field_value) AS top_value,
    max(IF(field_value IS NULL, 0, copies)) AS top_count
FROM counts GROUP BY column_name
"""

"""Schemas and reader for the input datasets, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_FIELDS = [
    "raw_id",
    "raw_inv",
    "raw_date",
    "raw_catalog",
    "raw_pcode",
    "raw_qty",
    "raw_custnum",
]
RAW_ORDERS = ", ".join(
    [
        "row_no bigint",
        *(f"{name} string" for name in ORDER_FIELDS),
        "received_at timestamp_ntz",
    ]
)
INTEGRATED_ORDERS = """
    id bigint, inv bigint, pcode string, order_ts timestamp_ntz, category string, qty bigint,
    custnum string, origen string, source_id bigint"""

SCHEMAS = {
    "catalog_orders": RAW_ORDERS,
    "web_orders": RAW_ORDERS,
    "product_master": """
        row_no bigint, raw_id string, raw_type string, raw_descrip string, raw_price string,
        raw_cost string, raw_pcode string, raw_supplier string""",
    "feed_lines": """
        file_name string, line_no bigint, feed string, line_text string,
        received_at timestamp_ntz""",
    "line_patches": "patch_id bigint, file_name string, line_no bigint, new_text string",
    "code_corrections": "correction_id bigint, feed string, wrong_code string, right_code string",
    "name_reviews": "review_id bigint, name_a string, name_b string, same_customer boolean",
    "staged_orders": INTEGRATED_ORDERS,
    "dw_facts": """
        id bigint, transaction_id bigint, customer_id bigint, invoice_num decimal(20,0),
        date_id bigint, product_pcode string, sucursal_id int, quantity int, source_id bigint""",
    "dw_customers": "customer_id bigint, customer_name string",
    "dw_products": """
        product_id string, category string, description string, price decimal(10,2),
        cost decimal(10,2), supplier string""",
    "dw_dates": """
        date_id bigint, full_date date, year int, month int, month_name string, month_short string,
        day int, day_of_week int, day_name string, quarter int, is_weekend boolean""",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named dataset."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset with its declared schema. Raises if the dataset does not exist."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))

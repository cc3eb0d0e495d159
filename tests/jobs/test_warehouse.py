import re
from datetime import datetime

import pytest

from cleanmart.queries.inputs import product_master
from cleanmart.sources.datasets import INTEGRATED_ORDERS
from cleanmart.sources.tables import literal_table
from cleanmart.warehouse.checks import check_constraints
from cleanmart.warehouse.schema import DIM_CUSTOMERS, Warehouse
from tests.helpers import assert_same_rows, rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def master(spark, odd_dir):
    return product_master(spark, odd_dir)


def orders(spark, *order_lines):
    data = [
        (
            order_id,
            640,
            "TY1100",
            datetime(2000, 2, 29),
            None,
            1,
            name,
            channel,
            source_id,
        )
        for order_id, (channel, source_id, name) in enumerate(order_lines, start=1)
    ]
    return literal_table(spark, data, INTEGRATED_ORDERS)


def test_reports_null_and_duplicate_primary_keys(spark):
    customers_df = literal_table(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], DIM_CUSTOMERS.columns
    )
    violations_df = check_constraints({DIM_CUSTOMERS: customers_df}).select(
        "bad_value", "violation", "row_count"
    )
    assert_same_rows(violations_df, [("1", "primary_key", 2), (None, "primary_key", 1)])

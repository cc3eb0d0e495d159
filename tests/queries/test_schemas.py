"""Check that queries handle empty tables and return their published schemas."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cleanmart.checkpoints import scratch_scope
from cleanmart.queries.catalog import all_queries
from tests.odd_tables import write_edge_case_tables

SCHEMA_LINES = Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
SCHEMAS = dict(line.split(": ") for line in SCHEMA_LINES)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(empty_data_dir, empty=True)

    @scratch_scope()
    def run_query(query):
        result = query(spark, str(empty_data_dir))
        result.collect()
        return result.schema.simpleString()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, query) for name, query in all_queries().items()
        }


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name != "run_orders_etl"]
)
def test_output_schema_on_empty_tables(runs, name):
    assert runs[name].result() == StructType.fromDDL(SCHEMAS[name]).simpleString()


def test_orders_etl_requires_both_feeds(runs):
    assert isinstance(runs["run_orders_etl"].exception(), FileNotFoundError)

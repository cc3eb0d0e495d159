"""Check that each query with reference SQL returns the same columns and rows as DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from cleanmart.queries.catalog import all_queries
from tests.helpers import assert_same_rows, run_sql

DATA_FOLDERS = ["built", "sf0.001"]


def _queries_with_sql():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    columns, expected = run_sql(sql, data_dir)
    result = query(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)

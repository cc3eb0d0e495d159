"""Check query plans for predicate pushdown, column pruning and shuffle-free row-level transforms."""

import re

import pytest

from cleanmart.queries import codes, conversions, files, profiles, repairs, warehouse


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_scanned_columns(plan_text):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: (.*)", plan_text)
    ]


@pytest.mark.parametrize(
    "query",
    [
        conversions.coerce_numbers,
        files.find_unbalanced_quotes,
        profiles.filter_missing,
        repairs.impute_by_mode,
        codes.snap_to_master,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, query):
    assert not re.search(r"\bExchange\b|Python|MapInArrow", plan(query))


def test_unused_columns_are_pruned(plan):
    assert parse_scanned_columns(plan(conversions.parse_web_dates)) == [
        ["row_no", "raw_catalog"]
    ]
    scanned_columns = parse_scanned_columns(plan(warehouse.product_margins))
    assert ["invoice_num", "product_pcode", "quantity"] in scanned_columns


@pytest.mark.parametrize("scale", ["large"], indirect=True)
def test_salting_adds_only_key_column_to_scan(plan, scale):
    plan_text = plan(warehouse.sales_by_month)
    expected_columns = [
        "id",
        "customer_id",
        "date_id",
        "product_pcode",
        "sucursal_id",
        "quantity",
    ]
    assert "_salt" in plan_text and expected_columns in parse_scanned_columns(plan_text)


def test_feed_filter_is_pushed_down(plan):
    assert "EqualTo(feed,web)" in plan(files.audit_feed_files)


@pytest.mark.parametrize(
    "query", [repairs.dedup_except_id, warehouse.reconcile_staged_with_stored]
)
def test_dedup_uses_partial_aggregation_and_single_shuffle(plan, query):
    plan_text = plan(query)
    assert "partial_min_by" in plan_text and plan_text.count(") Exchange") == 1

from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.errors import ArithmeticException

from cleanmart.plans import audits
from cleanmart.queries import cleaning
from cleanmart.sources.tables import literal_table
from tests import brute_force as brute
from tests.helpers import assert_same_rows

table = cache(brute.table)


@cache
def web(data_dir):
    return brute.clean_web(
        table(data_dir, "web_orders"), table(data_dir, "product_master")
    )


@cache
def catalog(data_dir):
    return brute.clean_catalog(
        table(data_dir, "catalog_orders"), table(data_dir, "product_master")
    )


@cache
def reviewed_catalog(data_dir):
    corrections = table(data_dir, "code_corrections")
    return brute.clean_catalog_reviewed(table(data_dir, "catalog_orders"), corrections)


def test_clean_web_orders(spark, data_dir, scale):
    assert_same_rows(cleaning.clean_web_orders(spark, data_dir), web(data_dir))


def test_clean_catalog_orders(spark, data_dir, scale):
    assert_same_rows(cleaning.clean_catalog_orders(spark, data_dir), catalog(data_dir))


def test_clean_catalog_without_master(spark, data_dir):
    expected = brute.clean_catalog(table(data_dir, "catalog_orders"), [])
    assert_same_rows(cleaning.clean_catalog_without_master(spark, data_dir), expected)


def test_enrich_catalog_orders(spark, data_dir):
    expected = brute.enrich_catalog(catalog(data_dir), web(data_dir))
    assert_same_rows(cleaning.enrich_catalog_orders(spark, data_dir), expected)


def test_integrate_orders(spark, data_dir, scale):
    expected = brute.assign_row_ids(
        web(data_dir) + brute.enrich_catalog(catalog(data_dir), web(data_dir))
    )
    assert_same_rows(cleaning.integrate_orders(spark, data_dir), expected)


def test_clean_web_orders_reviewed(spark, data_dir):
    corrections = table(data_dir, "code_corrections")
    expected = brute.clean_web_reviewed(table(data_dir, "web_orders"), corrections)
    assert_same_rows(cleaning.clean_web_orders_reviewed(spark, data_dir), expected)


def test_clean_catalog_orders_reviewed(spark, data_dir):
    result = cleaning.clean_catalog_orders_reviewed(spark, data_dir)
    assert_same_rows(result, reviewed_catalog(data_dir))


def test_orders_by_channel_category(spark, data_dir):
    groups = defaultdict(list)
    for row in web(data_dir) + catalog(data_dir):
        groups[row["origen"], row["category"]].append(row)
    expected = []
    for key, lines in groups.items():
        invoices = brute.distinct(brute.get_column(lines, "inv"))
        products = brute.distinct(brute.get_column(lines, "pcode"))
        quantities = [line["qty"] for line in lines if line["qty"] is not None]
        total_qty = sum(quantities) if quantities else None
        expected.append((*key, len(lines), len(invoices), len(products), total_qty))
    assert_same_rows(cleaning.orders_by_channel_category(spark, data_dir), expected)


def test_cleaning_row_balance(spark, data_dir):
    raw_web = table(data_dir, "web_orders")
    raw_catalog = table(data_dir, "catalog_orders")
    deduplicated_catalog = brute.deduplicate_catalog(
        raw_catalog, table(data_dir, "product_master")
    )
    stages_by_feed = {
        "web": (raw_web, raw_web, web(data_dir)),
        "catalog": (raw_catalog, deduplicated_catalog, catalog(data_dir)),
    }
    expected = []
    for feed, stages in stages_by_feed.items():
        received, unique, valid = (
            Counter(row["received_at"].date().replace(day=1) for row in rows)
            for rows in stages
        )
        expected += [
            (
                feed,
                month,
                count,
                count - unique[month],
                unique[month] - valid[month],
                valid[month],
            )
            for month, count in received.items()
        ]
    assert_same_rows(cleaning.cleaning_row_balance(spark, data_dir), expected)


def test_audit_catalog_repairs(spark, data_dir):
    expected = [
        (row["row_no"], column, old_value, str(row[column]))
        for row in catalog(data_dir)
        for column, old_value in [
            ("pcode", row["raw_pcode"]),
            ("category", row["raw_catalog"]),
            ("custnum", str(brute.whole(row["raw_custnum"]))),
        ]
        if old_value != str(row[column])
    ]
    assert_same_rows(cleaning.audit_catalog_repairs(spark, data_dir), expected)


def test_compare_cleaning_variants(spark, data_dir):
    automatic = {row["row_no"]: row for row in catalog(data_dir)}
    reviewed = {row["row_no"]: row for row in reviewed_catalog(data_dir)}
    expected = [
        (key, "only_automatic", None, None)
        for key in automatic.keys() - reviewed.keys()
    ]
    expected += [
        (key, "only_reviewed", None, None) for key in reviewed.keys() - automatic.keys()
    ]
    expected += [
        (key, column, automatic[key][column], reviewed[key][column])
        for key in automatic.keys() & reviewed.keys()
        for column, normalize in [("pcode", str), ("category", str.upper)]
        if normalize(automatic[key][column]) != normalize(reviewed[key][column])
    ]
    assert_same_rows(cleaning.compare_cleaning_variants(spark, data_dir), expected)


def test_run_orders_etl(spark, data_dir, scale):
    lines = table(data_dir, "feed_lines")
    master = table(data_dir, "product_master")
    orders = brute.integrate(
        brute.parse_file_records(lines, "web", repair_quotes=False),
        brute.parse_file_records(lines, "catalog", repair_quotes=True),
        master,
    )
    categories = {
        row["pcode"]: row["category"]
        for row in reversed(brute.filter_loadable_orders(orders))
    }
    prices = {
        brute.code(row["raw_pcode"]): brute.money(row["raw_price"])
        for row in master[::-1]
    }
    expected = [
        {
            **fact,
            "sucursal_name": {1: "Web", 2: "Catálogo"}[fact["sucursal_id"]],
            "product_id": fact["product_pcode"],
            "category": categories[fact["product_pcode"]],
            "price": prices.get(fact["product_pcode"]),
        }
        for fact in brute.build_new_facts(orders)
    ]
    assert expected
    assert_same_rows(cleaning.run_orders_etl(spark, data_dir), expected)


def test_run_reviewed_export(spark, data_dir):
    patches = brute.complete(table(data_dir, "line_patches"), ["new_text"])
    new_texts = {
        (patch["file_name"], patch["line_no"]): patch["new_text"] for patch in patches
    }
    lines = [
        {
            **row,
            "line_text": new_texts.get(
                (row["file_name"], row["line_no"]), row["line_text"]
            ),
        }
        for row in table(data_dir, "feed_lines")
    ]
    corrections = table(data_dir, "code_corrections")
    raw_web, raw_catalog = (
        brute.parse_file_records(lines, feed, False) for feed in ("web", "catalog")
    )
    expected = brute.assign_row_ids(
        brute.clean_web_reviewed(raw_web, corrections)
        + brute.clean_catalog_reviewed(raw_catalog, corrections)
    )
    assert_same_rows(cleaning.run_reviewed_export(spark, data_dir), expected)


def test_total_qty_raises_on_overflow(spark):
    def compute_total_qty(*quantities):
        schema = "origen string, category string, inv int, pcode string, qty bigint"
        orders = literal_table(
            spark, [("WEB", "TOYS", 1, "A", qty) for qty in quantities], schema
        )
        return audits.orders_by_channel_category(orders.coalesce(1)).first().total_qty

    assert compute_total_qty(2**63 - 1, 1, -5) == 2**63 - 5
    with pytest.raises(ArithmeticException):
        compute_total_qty(2**63 - 1, 1)

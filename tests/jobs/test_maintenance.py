import json
import re

import pytest
from cleanmart.queries import warehouse as queries
from cleanmart.queries import warehouse_sql
from cleanmart.queries.inputs import SNAPSHOTS, product_master, restore_warehouse
from cleanmart.sources import tables
from cleanmart.warehouse import maintenance
from cleanmart.warehouse.schema import (
    DIM_CUSTOMERS,
    FACT_ORDERS,
    QUARANTINED_FACTS,
    STAR_SCHEMA_TABLES,
)
from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows, run_sql


@pytest.fixture
def warehouse(spark, odd_dir):
    return restore_warehouse(spark, odd_dir, *SNAPSHOTS)


@pytest.fixture
def stop_at_rename(monkeypatch):
    """Return a function that injects a one-time failure just before the job's nth rename."""

    def inject_failure(fail_on_call):
        original_rename, calls = tables.rename, []

        def failing_rename(*args):
            calls.append(args)
            if len(calls) == fail_on_call:
                raise InterruptedError
            original_rename(*args)

        monkeypatch.setattr(tables, "rename", failing_rename)
        return pytest.raises(InterruptedError)

    return inject_failure


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_interrupted_compaction_preserves_facts(warehouse, stop_at_rename, rename):
    facts_before = rows(warehouse.read(FACT_ORDERS))
    with stop_at_rename(rename):
        maintenance.compact_facts(warehouse)
    assert_same_rows(warehouse.read(FACT_ORDERS), facts_before)


def test_replace_aborts_on_row_count_mismatch(warehouse):
    facts_before = rows(warehouse.read(FACT_ORDERS))
    with pytest.raises(RuntimeError, match="instead of"):
        warehouse.table(FACT_ORDERS).replace(
            warehouse.read(FACT_ORDERS).limit(3), len(facts_before)
        )
    assert_same_rows(warehouse.read(FACT_ORDERS), facts_before)


def test_merge_duplicate_customers(spark, data_dir):
    names = dict(sorted(run_sql(warehouse_sql.LOAD_DIM_CUSTOMERS, data_dir)[1]))
    leaders = brute.assign_cluster_leaders(
        name for name in names.values() if re.search(r"[^0-9\s]", name or "")
    )
    min_key_by_name = {
        name: key for key, name in reversed(names.items()) if name is not None
    }
    surviving_keys = {
        key: min_key_by_name.get(leaders.get(name, name), key)
        for key, name in names.items()
    }
    expected = [
        (DIM_CUSTOMERS.name, key, key, names[key])
        for key in set(surviving_keys.values())
    ]
    for fact_id, _, customer_key, *_ in run_sql(warehouse_sql.LOAD_WAREHOUSE, data_dir)[
        1
    ]:
        merged_key = surviving_keys.get(customer_key, customer_key)
        expected.append((FACT_ORDERS.name, fact_id, merged_key, names.get(merged_key)))
    assert len(set(surviving_keys.values())) < len(names)
    assert_same_rows(queries.merge_duplicate_customers(spark, data_dir), expected)


def test_merge_interrupted_between_writes_does_not_orphan_facts(
    warehouse, stop_at_rename
):
    def count_orphans():
        return (
            warehouse.read(FACT_ORDERS)
            .join(warehouse.read(DIM_CUSTOMERS), "customer_id", "anti")
            .count()
        )

    orphans_before = count_orphans()
    with stop_at_rename(4):
        maintenance.merge_customers(warehouse)
    assert count_orphans() == orphans_before
    assert maintenance.merge_customers(warehouse) == {
        "customers_merged": 1,
        "facts_moved": 0,
    }
    assert count_orphans() == orphans_before and not any(
        maintenance.merge_customers(warehouse).values()
    )


def test_repair_is_restartable_and_idempotent(
    spark, odd_dir, warehouse, stop_at_rename
):
    facts_before = rows(warehouse.read(FACT_ORDERS))
    master = product_master(spark, odd_dir)
    with stop_at_rename(1):
        maintenance.repair_warehouse(warehouse, master)
    assert len(maintenance.repair_warehouse(warehouse, master)) == 6
    quarantined_df = warehouse.read(QUARANTINED_FACTS).drop("reason")
    assert_same_rows(warehouse.read(FACT_ORDERS).union(quarantined_df), facts_before)

    repaired_tables = {
        spec: rows(warehouse.read(spec))
        for spec in (*STAR_SCHEMA_TABLES, QUARANTINED_FACTS)
    }
    assert list(maintenance.repair_warehouse(warehouse, master)) == [maintenance.KEPT]
    for spec, expected in repaired_tables.items():
        assert_same_rows(warehouse.read(spec), expected)

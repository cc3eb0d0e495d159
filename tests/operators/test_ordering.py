import random
from collections import Counter

import pytest

from cleanmart.operators import ordering
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows, session_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_dedup_keeps_first_row_even_with_higher_id(spark):
    df = literal_table(
        spark, [(1, 9, None), (2, 4, None), (3, 9, "x")], "at int, id int, v string"
    )
    assert_same_rows(
        ordering.dedup_except_id(df, "at", "id"), [(1, 9, None), (3, 9, "x")]
    )
    assert ordering.dedup_except_id(df, "at").count() == 3


def test_dedup_by_key_preserves_nulls_in_first_row(spark):
    df = literal_table(
        spark, [(2, "k", "later"), (1, "k", None)], "at int, key string, v string"
    )
    assert_same_rows(ordering.dedup_by_key(df, ["key"], "at"), [(1, "k", None)])
    assert_same_rows(ordering.dedup_by_key(df.select("key"), ["key"], "key"), [("k",)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_regardless_of_partitioning(spark, partitions):
    keys = random.Random(3).sample(range(-(10**15), 10**15), 500)
    df = literal_table(spark, zip(keys), "key bigint").repartition(partitions)
    assert_same_rows(
        ordering.assign_ids(df, ["key"], start=11), enumerate(sorted(keys), 11)
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(4)
    groups = [None, "a", *["hot"] * 9, "z"]
    data = [(rng.choice(groups), position, rng.randrange(9)) for position in range(600)]
    totals, expected = Counter(), []
    for group, position, amount in data:
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))
    df = literal_table(spark, data, "kind string, at int, amount int")
    assert_same_rows(
        ordering.running_total(df, ["at"], "amount", "total", ["kind"]), expected
    )


def test_unioned_sources_are_numbered_sequentially(spark):
    first = literal_table(spark, [(9, "a"), (5, "b")], "at int, name string")
    second = literal_table(spark, [(7, 1)], "number int, at int")
    unioned = ordering.stack_and_number([first, second], "at")
    assert_same_rows(unioned, [(1, 5, "b", None), (2, 9, "a", None), (3, 1, None, 7)])
    assert rows(ordering.preview(unioned, "at", rows=2).select("at")) == [(1,), (5,)]


def test_dedup_with_string_columns_uses_single_min_by_aggregate(spark, capsys):
    data = [(2, 7, "later", 1), (1, 7, None, 2), (3, None, "x", None)]
    df = literal_table(spark, data, "at int, _first int, text string, amount int")
    deduplicated = ordering.dedup_by_key(df, ["_first"], "at")
    deduplicated.explain()
    assert capsys.readouterr().out.count("partial_min_by") == 1
    assert_same_rows(deduplicated, data[1:])

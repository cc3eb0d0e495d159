import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cleanmart.operators import joins, skew
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows, session_settings


@pytest.fixture
def orders(spark):
    return literal_table(
        spark, [(1, 7001), (2, 7009), (3, None), (4, 7001)], "at int, who int"
    )


@pytest.fixture
def invoices(spark):
    data = [
        (5, 7001, "Later"),
        (1, 7001, None),
        (2, 7001, "First"),
        (3, None, "Nobody"),
    ]
    return literal_table(spark, data, "at int, inv int, name string")


def make_skewed_df(spark, num_rows):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END"
    return spark.range(num_rows).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, scale, how):
    df = make_skewed_df(spark, 600)
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS v")
    joined = skew.lookup(df, lookup_df, "key", how)
    assert_same_rows(
        joined, rows(df.join(lookup_df, "key", how).select(*joined.columns))
    )


@pytest.mark.parametrize("scale", ["large"], indirect=True)
def test_hot_key_is_spread_across_partitions(spark, scale):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = skew.lookup(
            make_skewed_df(spark, 30_000), spark.range(30_000).toDF("key"), "key"
        )
        sizes = [
            size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 30_000 / 4


@pytest.mark.parametrize("scale", ["large"], indirect=True)
def test_salting_splits_all_hot_keys_when_rows_differ_only_in_a_struct(spark, scale):
    df = spark.range(30_000).selectExpr("struct(id) AS row", "id % 250 AS key")
    lookup_df = spark.range(250).selectExpr("int(id) AS key")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "250",
    }
    with session_settings(spark, settings):
        joined = skew.salted_join(df, lookup_df, ["key"], "inner")
        key_partitions = rows(joined.select("key", F.spark_partition_id()))
    partitions_per_key = Counter(key for key, _ in set(key_partitions))
    assert len(key_partitions) == 30_000 and min(partitions_per_key.values()) > 1


@pytest.mark.parametrize("scale", ["large"], indirect=True)
def test_salting_preserves_columns_that_collide_with_internal_names(spark, scale):
    df = make_skewed_df(spark, 600).selectExpr("key", "id AS _salt", "-id AS _HOT")
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "2 * id AS _salts")
    assert_same_rows(
        skew.lookup(df, lookup_df, "key"), rows(df.join(lookup_df, "key", "left"))
    )


def test_bucket_join_does_not_drop_or_duplicate_pairs(spark, scale):
    index = make_skewed_df(spark, 90).dropna().withColumnRenamed("id", "a")
    probes = make_skewed_df(spark, 200).dropna().withColumnRenamed("id", "b")
    sides = (skew.Expansion(side, lambda df: df, 200) for side in (index, probes))
    joined = skew.bucket_join(*sides, "key", F.col("a") <= F.col("b")).select("a", "b")
    assert_same_rows(
        joined, rows(index.join(probes, "key").filter("a <= b").select("a", "b"))
    )


def test_corrections_apply_once_and_allow_null_replacements(spark, scale):
    df = literal_table(spark, zip(["a", "b", "c", "d", None]), "v string")
    data = [("a", "b"), ("b", "c"), ("c", None)]
    corrections = literal_table(spark, data, "value string, replacement string")
    assert_same_rows(
        joins.apply_corrections(df, "v", corrections, flag="changed"),
        [("b", True), ("c", True), (None, True), ("d", False), (None, False)],
    )


def test_enrichment_uses_first_non_null_name_or_falls_back_to_key(orders, invoices):
    enriched = joins.enrich_by_lookup(orders, invoices, "who", "inv", "name", "at")
    assert_same_rows(enriched, [(1, "First"), (2, "7009"), (3, None), (4, "First")])


def test_duplicate_master_keys_do_not_fan_out_rows(orders, invoices):
    joined = joins.join_master(orders, invoices.filter("at > 1"), "who", "inv", "at")
    assert_same_rows(
        joined.drop("who"), [(1, "First"), (2, None), (3, None), (4, "First")]
    )


def test_null_keys_never_match_in_membership_checks(orders, invoices):
    keys = invoices.select("inv")
    assert_same_rows(
        joins.filter_by_membership(orders, "who", keys), [(1, 7001), (4, 7001)]
    )
    assert_same_rows(
        joins.filter_by_membership(orders, "who", keys, True), [(2, 7009), (3, None)]
    )
    assert_same_rows(joins.find_unmatched_keys(orders, "who", keys), [(7009, 1)])


@pytest.mark.parametrize("scale", ["large"], indirect=True)
@pytest.mark.parametrize("group_rows", [3, 300])
def test_corrections_share_downstream_shuffle_unless_skewed(
    spark, scale, capsys, group_rows
):
    df = spark.range(600).selectExpr(
        f"nullif(id div {group_rows}, 0) AS sale", "nullif(id, 7) v"
    )
    fixes = df.filter("v % 2 = 0").selectExpr(
        "sale", "v AS value", "nullif(-v, -4) AS replacement"
    )
    counts = (
        joins.apply_corrections(df, "v", fixes, within=["sale"])
        .groupBy("sale", "v")
        .count()
    )
    counts.explain()
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys == (["sale"] if group_rows == 3 else ["sale", "v", "v"])
    baseline = joins.apply_corrections(df, "v", fixes)
    assert_same_rows(counts, rows(baseline.groupBy("sale", "v").count()))

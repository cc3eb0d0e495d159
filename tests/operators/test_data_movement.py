"""Tests that operators avoid unnecessary shuffles, sorts and write volume."""

import re

import pytest
from pyspark.sql import functions as F

from cleanmart.checkpoints import BROADCAST_SETTING
from cleanmart.operators import (
    candidates,
    entities,
    joins,
    length_tiles,
    ordering,
    similarity,
)
from cleanmart.operators.candidates import prepare_texts
from cleanmart.sources import tables
from tests.helpers import assert_same_rows, rows, session_settings


@pytest.fixture
def shuffled_rows(capsys):
    """Return a function that executes a DataFrame and sums the rows in its shuffle stages."""

    def count_shuffled_rows(df):
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
        )
        return sum(map(float, row_counts))

    return count_shuffled_rows


@pytest.fixture
def tight_broadcast(spark):
    """Lower the broadcast threshold to fit a few dozen names, but not hundreds."""
    with session_settings(spark, {BROADCAST_SETTING: "1k"}):
        yield


def make_dissimilar_names(spark, count):
    """Generate synthetic, equal-length names that do not fuzzy-match each other."""
    return spark.range(count, numPartitions=1).selectExpr(
        "id", "left(md5(string(id)), 20) AS name"
    )


@pytest.fixture
def one_typo(spark):
    """Return dissimilar names plus a truncated copy of the first, and their canonical name map."""
    canonical_names = {
        name: name for _, name in rows(make_dissimilar_names(spark, 300))
    }
    first = next(iter(canonical_names))
    canonical_names[first[:-1]] = first
    return (
        tables.literal_table(
            spark, enumerate(canonical_names), "id bigint, name string"
        ),
        canonical_names,
    )


def test_names_are_shuffled_to_tiles_in_blocks(spark, shuffled_rows):
    large_side, small_side = (
        prepare_texts(make_dissimilar_names(spark, size), F.col("name"), 80)
        for size in (12_000, 5)
    )
    matches = length_tiles.find_matches_by_tile(large_side, small_side, 80)
    assert shuffled_rows(matches) < 20
    assert_same_rows(matches.select("score"), [(100.0,)] * 5)


def test_write_stage_uses_high_compression_unless_session_sets_codec(spark, tmp_path):
    def measure_written_bytes(session, output_dir):
        df = session.range(50_000, numPartitions=1)
        assert tables.write_stage(df, str(output_dir)).intersect(df).count() == 50_000
        return sum(file.stat().st_size for file in output_dir.glob("*.parquet"))

    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert 2 * measure_written_bytes(spark, tmp_path / "open") < measure_written_bytes(
        snappy_session, tmp_path / "chosen"
    )


def test_unreferenced_lookup_rows_cause_no_shuffle(
    spark, tight_broadcast, shuffled_rows
):
    invoices = make_dissimilar_names(spark, 500).selectExpr(
        "id AS at", "id AS inv", "name"
    )
    orders = spark.range(100).selectExpr("id", "nullif(id % 5 - 1, 3) AS who")
    enriched = joins.enrich_by_lookup(orders, invoices, "who", "inv", "name", "at")
    assert shuffled_rows(enriched) == 0
    expected_names = [
        "-1",
        *(name for _, name in rows(make_dissimilar_names(spark, 3))),
        None,
    ]
    assert_same_rows(enriched, enumerate(expected_names * 20))


def test_unmatched_names_map_to_themselves_without_a_shuffle(
    one_typo, tight_broadcast, shuffled_rows
):
    names, canonical_names = one_typo
    clusters = entities.cluster_names(names, "name", "id")
    assert shuffled_rows(clusters) == 0
    assert_same_rows(clusters, canonical_names.items())


def test_large_tables_are_not_shuffled_before_tiling(
    spark, tight_broadcast, monkeypatch, capsys
):
    original_checkpoint = candidates.checkpoint_with

    def explain_and_checkpoint(df, **metrics):
        df.explain()
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(candidates, "checkpoint_with", explain_and_checkpoint)
    left_df = make_dissimilar_names(spark, 300)
    right_df = make_dissimilar_names(spark, 200).toDF("key", "known")
    pairs = similarity.token_similarity_join(left_df, right_df, "name", "known")
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Exchange" not in plans
    assert_same_rows(pairs.select("id", "key"), zip(range(200), range(200)))


def test_unmatched_names_form_singleton_groups_without_a_shuffle(
    one_typo, tight_broadcast, shuffled_rows
):
    names, (first, *unmatched_names, typo) = one_typo
    chains = entities.find_name_chains(names, "name", "id")
    assert shuffled_rows(chains) == 0
    matched_rows = [(first, typo, 2, 1), (typo, typo, 2, 1)]
    assert_same_rows(
        chains, matched_rows + [(name, name, 1, 1) for name in unmatched_names]
    )


def test_stack_and_number_sorts_only_by_order_column(spark, monkeypatch, capsys):
    original_checkpoint = ordering.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", explain_and_checkpoint)
    sources = [spark.range(size).selectExpr("-id AS at") for size in (3, 0, 2)]
    result = ordering.stack_and_number(sources, "at")
    assert set(re.findall(r"Sort \[(\w+)", capsys.readouterr().out)) == {"at"}
    assert rows(result) == [(1, -2), (2, -1), (3, 0), (4, -1), (5, 0)]


def test_self_join_compares_each_slice_pair_once(spark, monkeypatch, shuffled_rows):
    monkeypatch.setattr(length_tiles, "_slices", lambda band: 4)
    names_with_duplicate = (
        make_dissimilar_names(spark, 300)
        .union(make_dissimilar_names(spark, 1))
        .coalesce(1)
    )
    names = prepare_texts(names_with_duplicate, F.col("name"), 85)
    matches = length_tiles.find_matches_by_tile(names, names, 85)
    assert shuffled_rows(matches) == 4 * 4 + 1
    assert_same_rows(matches.select("score"), [(100.0,)])


def test_values_unchanged_by_repair_cause_no_shuffle(
    spark, tight_broadcast, shuffled_rows
):
    def repair(df, column):
        replacement = f"CASE id WHEN 0 THEN NULL WHEN 1 THEN 'mended' ELSE {column} END"
        return df.selectExpr(f"{column} AS value", f"{replacement} AS replacement")

    names = make_dissimilar_names(spark, 300)
    repaired = joins.repair_columns(names, {"name": repair})
    assert shuffled_rows(repaired) == 0
    assert_same_rows(repaired, [(0, None), (1, "mended"), *rows(names)[2:]])


def test_only_changed_names_are_looked_up(one_typo, tight_broadcast, shuffled_rows):
    names, canonical_names = one_typo
    first, second, *_ = canonical_names
    invoices = names.selectExpr("*", "IF(id = 1, 300, id) AS inv")
    unified = entities.unify_names(invoices, "name", "inv", "id").drop("id", "inv")
    assert shuffled_rows(unified) == 0
    expected = [
        (name, canonical, second if canonical == first else canonical)
        for name, canonical in canonical_names.items()
    ]
    assert_same_rows(unified, expected)

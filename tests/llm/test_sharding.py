import itertools
import random

import pytest
from pyspark.sql import functions as F

from cleanmart.llm.sharding import TOLERANCE, assign_shards, write_shards
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, records, rows
from tests.llm.samples import make_edge_case_docs, table

COLUMNS = "doc_id bigint, key bigint, size bigint"


def group_by_shard(sharded):
    """Group rows by shard and assert that each shard's slots are consecutive from 0."""
    sorted_rows = sorted(records(sharded), key=lambda row: (row["shard"], row["slot"]))
    shards = {
        shard_id: list(shard_rows)
        for shard_id, shard_rows in itertools.groupby(
            sorted_rows, lambda row: row["shard"]
        )
    }
    for shard_rows in shards.values():
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_key_ranges_despite_a_hot_key(spark):
    rng = random.Random(1)
    input_rows = [
        (i, rng.randrange(900) if i % 3 else 7, (1 + i % 40) ** 2) for i in range(6000)
    ]
    sharded = assign_shards(literal_table(spark, input_rows, COLUMNS), "key", "size", 8)
    assert_same_rows(sharded.select("doc_id", "key", "size"), input_rows)

    shards = group_by_shard(sharded)
    target_size = sum(size for _, _, size in input_rows) / 8
    assert list(shards) == list(range(8))
    for shard_rows in shards.values():
        assert (
            abs(sum(row["size"] for row in shard_rows) / target_size - 1) <= TOLERANCE
        )
    keys = [[row["key"] for row in shard_rows] for shard_rows in shards.values()]
    assert sum(keys, []) == sorted(key for _, key, _ in input_rows)
    assert {a[-1] for a, b in itertools.pairwise(keys) if a[-1] == b[0]} == {7}


def test_result_is_independent_of_input_partitioning(spark):
    input_df = spark.range(500).selectExpr(
        "id AS doc_id", "id % 97 AS key", "id AS size"
    )
    results = [assign_shards(input_df.repartition(n), "key", "size", 3) for n in (1, 5)]
    assert_same_rows(results[0], rows(results[1]))


def test_handles_edge_case_rows_and_string_keys(spark):
    docs = table(spark, make_edge_case_docs()).withColumn("shard", F.lit("old"))
    sharded = assign_shards(docs, F.substring("text", 1, 30), F.octet_length("text"), 4)
    assert sharded.columns == [*docs.columns, "slot"]
    sorted_rows = [
        row for shard_rows in group_by_shard(sharded).values() for row in shard_rows
    ]
    expected = sorted((text or "")[:30] for _, text in make_edge_case_docs())
    assert [(row["text"] or "")[:30] for row in sorted_rows] == expected


def test_identical_rows_are_assigned_to_the_same_shard(spark):
    sharded = assign_shards(
        literal_table(spark, [(1, 1, 5)] * 6, COLUMNS), "key", "size", 3
    )
    assert [len(shard_rows) for shard_rows in group_by_shard(sharded).values()] == [6]


def test_write_shards_round_trip(spark, tmp_path):
    input_df = spark.range(200).selectExpr("id AS doc_id", "-id AS key", "1 AS size")
    sharded = assign_shards(input_df, "key", "size", 4)
    write_shards(sharded, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/shard=*"))) == 4
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), records(sharded))


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    empty_df = literal_table(spark, [], COLUMNS)
    assert assign_shards(empty_df, "key", "size", 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(empty_df, "key", "size", 0)

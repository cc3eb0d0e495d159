"""Tests for the predefined queries and corpus pipeline on shared and edge-case tables."""

import itertools
import os
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cleanmart.checkpoints import scratch_table
from cleanmart.llm import queries, queries_sql
from cleanmart.llm.corpus import SCHEMAS, read_table
from cleanmart.llm.tokenizer import default_tokenizer_path
from cleanmart.sources.tables import literal_table
from tests.helpers import assert_same_rows, records, rows
from tests.llm.samples import (
    make_edge_case_docs,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.llm.test_near_dedup import brute_force_dedup as all_pairs
from tests.llm.test_toxicity import make_toxic_text


@pytest.fixture
def small(shared_data):
    return os.path.join(shared_data, "sf0.001")


@pytest.fixture
def medium(shared_data):
    return os.path.join(shared_data, "sf0.01")


def texts(spark, data_dir, table_name="documents"):
    return sorted(row[:2] for row in rows(read_table(spark, data_dir, table_name)))


def token_ids(spark, data_dir, end_id):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id, text in texts(spark, data_dir)
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["lines", "substrings"],
)
def test_matches_reference_sql(spark, medium, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium}/documents.parquet'"
        )
        assert_same_rows(query(spark, medium), connection.execute(sql).fetchall())


def test_toxicity_precision_and_recall_on_held_out_labels(spark, shared_data):
    data_dir = os.path.join(shared_data, "sf0.1")
    scored = queries.toxicity(spark, data_dir).filter("held_out")
    labelled = scored.join(read_table(spark, data_dir, "labels"), "doc_id")
    pairs = rows(labelled.select("predicted", "toxic"))
    true_positives = pairs.count((1, 1))
    assert true_positives > 0.97 * (true_positives + pairs.count((1, 0)))
    assert true_positives > 0.85 * (true_positives + pairs.count((0, 1)))


def test_near_dedup(spark, medium):
    assert_same_rows(
        queries.near_dedup(spark, medium), all_pairs(texts(spark, medium), 2)
    )


def test_decontamination_flags_exactly_the_docs_containing_benchmark_items(
    spark, medium
):
    benchmark_items = [text.lower() for _, text in texts(spark, medium, "benchmark")]
    expected = [
        (i, any(item in t.lower() for item in benchmark_items))
        for i, t in texts(spark, medium)
    ]
    result = queries.decontamination(spark, medium)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


def test_sharding(spark, medium):
    sharded = queries.sharding(spark, medium)
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()))
        for i, t in texts(spark, medium)
    ]
    assert_same_rows(sharded.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = [size for _, size in rows(sharded.groupBy("shard").sum("size"))]
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.1 * min(shard_sizes)


def test_token_files(spark, small):
    ids = token_ids(spark, small, end_id=0)
    starts = itertools.accumulate(map(len, ids.values()), initial=0)
    expected = [
        (i, start, len(ids[i]), zlib.crc32(ids[i])) for i, start in zip(ids, starts)
    ]
    assert_same_rows(queries.token_files(spark, small), expected)


def test_packing(spark, small):
    ids = token_ids(spark, small, end_id=1)
    chunks = records(queries.packing(spark, small))
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        expected_ids = ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(expected_ids)
        assert chunk["offset"] + chunk["length"] <= 2048


def test_language_model_outperforms_baseline_on_held_out_docs(spark, medium):
    scored = records(queries.language_model_scores(spark, medium))
    held_out = [row for row in scored if row["held_out"]]
    assert scored[0]["train_tokens"] == sum(
        r["n_tokens"] for r in scored if not r["held_out"]
    )
    assert np.median([row["score"] - row["base_score"] for row in held_out]) > 0


def write_input_tables(spark, data_dir, documents, labels, benchmark):
    tables = {
        "documents": [
            (i, text, None, "made up", len(text or "") or None) for i, text in documents
        ],
        "labels": [(doc_id, None, toxic) for doc_id, toxic in labels],
        "benchmark": benchmark,
    }
    for name, table_rows in tables.items():
        df = add_conflicting_columns(literal_table(spark, table_rows, SCHEMAS[name]))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_docs(spark, tmp_path):
    toxic_docs = [(i, make_toxic_text(i)) for i in range(40)]
    clean_docs = [
        (i, f"{generate_text(i, 120)}\nAll rights reserved") for i in range(40, 240)
    ]
    injected_docs = [
        (300, replace_random_words(generate_text(50, 120), 1, 0)),
        (301, f"{generate_text(301, 9)} {generate_text('quiz', 30)}"),
    ]
    labels = [(i, int(i < 40)) for i in range(240)]
    documents = toxic_docs + clean_docs + injected_docs + make_edge_case_docs()
    data_dir = write_input_tables(
        spark, tmp_path, documents, labels, [(1, generate_text("quiz", 30))]
    )

    docs = original_docs = read_table(spark, data_dir, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40), [], [300, 2**63 - 1], [301]]
    ):
        stage_input = docs
        docs = scratch_table(stage(spark, docs, data_dir), "stage")
        assert docs.dtypes == original_docs.dtypes
        assert_same_rows(
            stage_input.select("doc_id").subtract(docs.select("doc_id")),
            zip(dropped_ids),
        )
    cleaned_doc = docs.filter("doc_id = 40").first()
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (
        generate_text(40, 120),
        len(generate_text(40, 120)),
    )

    packed = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        packed.filter("start = 0").select("doc_id"), rows(docs.select("doc_id"))
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()

"""Queries that run each corpus operator on a table in a data directory and summarize the output."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import new_scratch_path, scratch_table
from cleanmart.llm.corpus import read_table, text_or_empty
from cleanmart.llm.decontamination import find_contamination
from cleanmart.llm.embedding_dedup import near_duplicate_embeddings
from cleanmart.llm.language_model import score_documents, train_language_model
from cleanmart.llm.line_dedup import dedup_lines
from cleanmart.llm.near_dedup import near_duplicates
from cleanmart.llm.packing import chunk_documents, pack_chunks
from cleanmart.llm.sharding import assign_shards, write_shards
from cleanmart.llm.substring_dedup import dedup_substrings
from cleanmart.llm.token_files import read_token_files, write_token_files
from cleanmart.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from cleanmart.operators.ordering import running_total


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, holding out one third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(3, 1))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize the result per document."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label, at cosine similarity 0.93."""
    return near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shards balanced by bytes and read back their assignments."""
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    path = new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    # Sharding on a hash of the text mixes the sources and keeps identical texts adjacent.
    sharded = assign_shards(docs, F.xxhash64(text_or_empty()), size, shards=8)
    write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    return stored.select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents and summarize the result per document."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC and read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, end_id=0)
    checksums = read_token_files(spark, path).mapInArrow(
        _compute_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    sort_cols = ["doc_id", "ids_crc32"]
    with_end_offsets = running_total(
        scratch_table(checksums, "digests"), sort_cols, "n_tokens", "end"
    )
    start = F.col("end") - F.col("n_tokens")
    return with_end_offsets.select(
        "doc_id", start.alias("start"), "n_tokens", "ids_crc32"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark text, with the matched item count and closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    closest = F.array_min(
        F.transform("matches", lambda m: F.struct(m["edits"], m["item_id"]))
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["edits"].alias("edits"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.8 over word bigrams."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained with a 10% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(10, 0)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return their placements."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), end_id=1, capacity=2048
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), 2048
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag holdout rows by CRC32, so any tool can reproduce the split. Null ids are not flagged."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = batch["token_ids"]
        ids, offsets = (
            token_lists.values.to_numpy().astype("<i4", copy=False),
            token_lists.offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": token_lists.value_lengths().cast(pa.int64()),
                "ids_crc32": pa.array(checksums, pa.int64()),
            }
        )

"""Pack documents into training sequences with little padding, using shortest-pack-first packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
built from a histogram of chunk lengths, whose size depends on the sequence length rather than the
corpus size. Each chunk's placement is then looked up in the plan by its global rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.functions.values import quoted, unique_column_name
from cleanmart.llm.arrays import binary_array, spans, struct_array, rebatch_by_text_size
from cleanmart.llm.corpus import select_id_and_text
from cleanmart.llm.tokenizer import broadcast_encoder
from cleanmart.operators.ordering import assign_ids

SEQUENCE_LENGTH = 2048
BYTES_PER_ID = 4
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


class Placement(NamedTuple):
    """Maps chunks from ``first_rank`` onward to consecutive sequences, ``copies`` per sequence."""

    first_rank: int
    length: int
    copies: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the result with ``pack_chunks``."""
    return pack_chunks(
        chunk_documents(docs, end_id, capacity, tokenizer_path), capacity
    )


def chunk_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    The result has ``CHUNK_SCHEMA``; ``token_ids`` holds little-endian unsigned 32-bit ids. A null
    or empty text yields one chunk containing only ``end_id``. Rows with null or duplicate ids are
    processed like any other. Other columns are ignored, and empty input returns no chunks.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids, offsets = encode(batch["text"])
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            starts = capacity * spans(np.zeros_like(chunk_counts), chunk_counts)
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": binary_array(token_ids, chunk_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, both gapless from 0.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Chunks of equal
    length are ordered by ``doc_id`` and ``start``, and duplicate rows are packed separately.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    chunk_id_col = unique_column_name(chunks, "piece")
    placement_col = unique_column_name(chunks, "place")
    materialized = scratch_table(
        chunks.withColumn(chunk_id_col, F.monotonically_increasing_id()), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(plan_packs(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    broadcast_plan = chunks.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def get_placement(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        plan_index = np.searchsorted(broadcast_plan.value[:, 0], rank, side="right") - 1
        placement = Placement(*broadcast_plan.value[plan_index].T)
        sequence_index, chunk_index = np.divmod(
            rank - placement.first_rank, placement.copies
        )
        return struct_array(
            sequence_id=placement.first_sequence + sequence_index,
            offset=placement.offset + chunk_index * placement.length,
        )

    sort_keys = materialized.select("length", "doc_id", "start", chunk_id_col)
    ranked = assign_ids(
        sort_keys, [F.desc("length"), "doc_id", "start", chunk_id_col], "rank", start=0
    )
    return (
        materialized.join(
            ranked.select(chunk_id_col, get_placement("rank").alias(placement_col)),
            chunk_id_col,
        )
        .select(*map(quoted, chunks.columns), placement_col)
        .withColumns(
            {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
        )
        .drop(placement_col)
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunks, longest first, to the shortest existing packs, or to new ones if none fit.

    Packs with the same pattern of lengths are counted and extended as a group. Each length splits
    or creates at most two patterns, so there are never more than ``2 * capacity`` patterns.
    """
    pattern_heap: list[tuple[int, int, int]] = []
    plan: list[Placement] = []
    rank = n_sequences = 0
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            if pattern_heap and pattern_heap[0][0] + length <= capacity:
                used_tokens, first_sequence, n_available = heapq.heappop(pattern_heap)
                chunks_per_pack = 1
                n_packs = min(n_available, remaining)
                if n_packs < n_available:
                    heapq.heappush(
                        pattern_heap,
                        (used_tokens, first_sequence + n_packs, n_available - n_packs),
                    )
            else:
                chunks_per_pack = min(capacity // length, remaining)
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = remaining // chunks_per_pack
                n_sequences += n_packs
            plan.append(
                Placement(rank, length, chunks_per_pack, first_sequence, used_tokens)
            )
            heapq.heappush(
                pattern_heap,
                (used_tokens + chunks_per_pack * length, first_sequence, n_packs),
            )
            rank += chunks_per_pack * n_packs
            remaining -= chunks_per_pack * n_packs
    return plan


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and per-chunk ``doc_ids`` and ``offsets``.

    Sequences are padded to ``capacity`` unless their length is already a power of two. Each
    aggregation group is bounded by ``capacity`` token ids.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    grouped = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(BYTES_PER_ID, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, (padded_length * BYTES_PER_ID).cast("int"), padding).alias(
            "token_ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )

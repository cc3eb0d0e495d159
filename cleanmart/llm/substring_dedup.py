"""Deduplicate substrings across documents using a prefix-partitioned suffix tree.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (VLDB 2011), each prefix is extended until its suffixes fit in memory, and small subtrees
are grouped into one task. A task represents its subtrees as a suffix array plus a longest common
prefix (LCP) array, whose intervals are the internal nodes. A node at window depth is a repeated
window, and merging the leaves of such nodes within each document gives the maximal repeats.

Two optimisations limit the cost. First, the tree is truncated at window depth and its edges are
labelled with fingerprints, so each suffix is shuffled as a few bytes instead of as text. Second,
suffixes that cannot match to that depth are pruned: equal windows have the same minimiser, so a
window whose minimiser occurs in no other document is unique. Shared minimisers are joined back to
their documents, so pruning stays equally selective as the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import with_scratch_scope, scratch_table
from cleanmart.llm import arrays
from cleanmart.llm.corpus import (
    ROW_KEY,
    join_as_struct,
    select_id_and_text,
    row_key,
    checkpoint_step,
)
from cleanmart.llm.words import ngram_fingerprints, ngram_starts, split_words
from cleanmart.operators.skew import lookup

WINDOW = 50
SUFFIXES_PER_GROUP = 500_000

SPANS = "array<struct<start: int, end: int>>"

# Depths, in words, at which the tree can branch. Each has a 16-bit label, and the labels are packed
# into a suffix's ``path``. ``tail`` labels the last edge, which ends at window depth.
_DEPTHS = (1, 2, 4, 12)
_LABEL_BITS = 16
_LEVELS = len(_DEPTHS) + 1
_PLACE = np.dtype([("start", "<i4"), ("doc_id", "<i8"), ("text_hash", "<i8")])
_SUFFIX = np.dtype([("path", "<u8"), ("tail", "<u8"), *_PLACE.descr])
_PARCELS = "group bigint, records binary"

# A subtree larger than this fraction of a group is split by a longer prefix. The sampling rate is
# chosen so that a subtree of that size gets about _SAMPLES_PER_SUBTREE samples.
_SUBTREE_SHARE = 0.25
_SAMPLES_PER_SUBTREE = 100


class _Partitioning(NamedTuple):
    """The number of groups and the sorted keys of hot prefixes (those with too many suffixes)."""

    groups: int
    crowded: np.ndarray


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans of word positions, and ``text``, the remaining
    words joined by single spaces.

    Null or empty texts have no words, and long texts are not truncated. Repeats within one id are
    kept, so duplicate rows get the same result. Rows with a null id are excluded from matching and
    keep all their words. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("The window must have at least one word")
    texts = select_id_and_text(docs)
    with_spans, struct_col = join_as_struct(
        texts, _repeated_spans(texts, window, suffixes_per_group)
    )
    removed = F.coalesce(F.col(struct_col)["spans"], F.array().cast(SPANS))
    schema = (
        f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS}, text string"
    )
    with_spans = with_spans.select("doc_id", "text", removed.alias("removed"))
    return with_spans.mapInArrow(_remove_spans, schema)


@with_scratch_scope("repeats")
def _repeated_spans(docs: DataFrame, window: int, suffixes_per_group: int) -> DataFrame:
    """Return the maximal ``spans`` to remove for each ``ROW_KEY``."""
    texts = docs.filter("doc_id IS NOT NULL").select(*row_key(), "text")

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            suffixes = _extract_candidate_suffixes(batch, window)
            yield _pack_records(suffixes, _assign_groups(suffixes, partitioning))

    def find_repeats(packed: DataFrame, scheme: _Partitioning) -> DataFrame:
        schema = f"{_PARCELS}, repeated boolean"
        return packed.groupBy("group").applyInArrow(
            lambda rows: _find_repeated_windows(rows, scheme), schema
        )

    # Drop duplicate rows here so that they cannot skew a group, however many there are.
    candidates = texts.join(_shared_minimizers(texts, window).hint("merge"), ROW_KEY)
    candidates = checkpoint_step(candidates.dropDuplicates(ROW_KEY), "sharing")
    partitioning = _partition_prefixes(candidates, window, suffixes_per_group)
    first_pass = checkpoint_step(
        find_repeats(candidates.mapInArrow(partition_suffixes, _PARCELS), partitioning),
        "leaves",
    )
    # Windows too frequent for one task were salted by document. A second pass compares the first
    # occurrences from each group.
    unsalted = partitioning._replace(crowded=np.empty(0, np.uint64))
    second_pass = find_repeats(first_pass.filter("NOT repeated"), unsalted)
    by_document = first_pass.union(second_pass).filter("repeated").groupBy("group")
    schema = f"doc_id bigint, text_hash bigint, spans {SPANS}"
    return by_document.applyInArrow(lambda rows: _merge_windows(rows, window), schema)


def _minimizers(fingerprints: np.ndarray, window: int) -> np.ndarray:
    """Return the minimiser of each window: its smallest half-window n-gram hash, rehashed."""
    ngram_size = (window + 1) // 2
    min_hashes = ngram_fingerprints(fingerprints, ngram_size)
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return arrays.mix64(min_hashes)


def _shared_minimizers(texts: DataFrame, window: int) -> DataFrame:
    """Return the minimisers ``shared`` with another id, for each ``ROW_KEY`` that has any."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            starts, offsets = ngram_starts(words.offsets, window)
            keys = _minimizers(words.fingerprints(), window)[starts]
            doc_idx = arrays.offsets_to_run_ids(offsets)
            run_starts = arrays.run_offsets(keys, doc_idx)[:-1]
            row_keys = batch.select(ROW_KEY).take(doc_idx[run_starts])
            yield row_keys.append_column(
                "key", pa.array(keys[run_starts].view(np.int64))
            )

    minimizers = texts.mapInArrow(
        extract_minimizers, "doc_id bigint, text_hash bigint, key bigint"
    )
    minimizers = scratch_table(minimizers, "minimizers")
    key_flags = minimizers.groupBy("key").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = lookup(
        minimizers, key_flags.filter("is_shared").select("key"), "key", "left_semi"
    )
    return checkpoint_step(
        shared.groupBy(*ROW_KEY).agg(F.collect_set("key").alias("shared")), "shared"
    )


def _extract_candidate_suffixes(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return the suffixes in a batch whose first ``window`` words may occur in another document."""
    words = split_words(batch["text"])
    fingerprints = words.fingerprints()
    starts, offsets = ngram_starts(words.offsets, window)
    minimizers = _minimizers(fingerprints, window)[starts]
    runs = arrays.run_offsets(minimizers)
    is_shared = np.isin(
        minimizers[runs[:-1]].view(np.int64), batch["shared"].flatten().to_numpy()
    )
    is_candidate = np.repeat(is_shared, np.diff(runs))
    starts = starts[is_candidate]
    doc_idx = arrays.offsets_to_run_ids(offsets)[is_candidate]

    path = np.zeros(len(starts), np.uint64)
    for depth in _DEPTHS:
        label = ngram_fingerprints(fingerprints, min(depth, window))[starts]
        path = path << np.uint64(_LABEL_BITS) | label >> np.uint64(64 - _LABEL_BITS)
    suffixes = np.empty(len(starts), _SUFFIX)
    suffixes["path"] = path
    suffixes["tail"] = ngram_fingerprints(fingerprints, window)[starts]
    suffixes["start"] = starts - words.offsets[doc_idx]
    for name in ROW_KEY:
        suffixes[name] = batch[name].to_numpy()[doc_idx]
    return suffixes


def _prefix_keys(suffixes: np.ndarray, level: int) -> np.ndarray:
    """Hash the first ``level`` labels of each suffix."""
    if level == _LEVELS:
        return suffixes["tail"] ^ arrays.mix64(suffixes["path"])
    return arrays.mix64(suffixes["path"] >> np.uint64(64 - _LABEL_BITS * level), level)


def _partition_prefixes(
    texts: DataFrame, window: int, suffixes_per_group: int
) -> _Partitioning:
    """Estimate the group count and hot prefixes from a uniform sample of the suffixes.

    The sample affects only partitioning, never the result. Each level has at most a few hot
    prefixes per group, which bounds the data collected to the driver.
    """
    max_subtree_size = suffixes_per_group * _SUBTREE_SHARE
    sample_interval = max(int(max_subtree_size / _SAMPLES_PER_SUBTREE), 1)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            suffixes = _extract_candidate_suffixes(batch, window)
            hashes = arrays.mix64(
                arrays.mix64(suffixes["doc_id"]) + suffixes["start"].astype(np.uint64)
            )
            sampled = suffixes[hashes % np.uint64(sample_interval) == 0]
            keys = [_prefix_keys(sampled, level) for level in range(1, _LEVELS + 1)]
            yield pa.record_batch({"prefix": np.concatenate(keys).view(np.int64)})

    prefixes = scratch_table(
        texts.mapInArrow(sample_prefixes, "prefix bigint"), "prefixes"
    )
    hot_prefixes = (
        prefixes.groupBy("prefix")
        .count()
        .filter(F.col("count") * sample_interval > max_subtree_size)
        .toArrow()
    )
    min_groups = math.ceil(
        prefixes.count() / _LEVELS * sample_interval / suffixes_per_group
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    keys = np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
    return _Partitioning(max(min_groups, 4 * parallelism), keys)


def _is_hot_prefix(keys: np.ndarray, partitioning: _Partitioning) -> np.ndarray:
    bounds = [
        np.searchsorted(partitioning.crowded, keys, side) for side in ("left", "right")
    ]
    return bounds[0] < bounds[1]


def _assign_groups(suffixes: np.ndarray, partitioning: _Partitioning) -> np.ndarray:
    """Group suffixes by their shortest non-hot prefix, salting hot windows by document."""
    keys = _prefix_keys(suffixes, 1)
    hot_idx = np.flatnonzero(_is_hot_prefix(keys, partitioning))
    for level in range(2, _LEVELS + 1):
        keys[hot_idx] = _prefix_keys(suffixes[hot_idx], level)
        hot_idx = hot_idx[_is_hot_prefix(keys[hot_idx], partitioning)]
    keys[hot_idx] += _row_hashes(suffixes[hot_idx])
    return keys % np.uint64(partitioning.groups)


def _pack_records(
    records: np.ndarray, groups: np.ndarray, **flags: bool
) -> pa.RecordBatch:
    """Pack each group's records into one binary value to avoid shuffling a row per record."""
    order = np.argsort(groups, kind="stable")
    offsets = arrays.run_offsets(groups[order])
    return pa.record_batch(
        {
            "group": groups[order[offsets[:-1]]].astype(np.int64),
            "records": arrays.binary_array(records.take(order), offsets),
            **{name: np.full(len(offsets) - 1, flag) for name, flag in flags.items()},
        }
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return arrays.raw_bytes(packed["records"].combine_chunks())[0].view(dtype)


def _row_hashes(records: np.ndarray) -> np.ndarray:
    return arrays.mix64(records["doc_id"]) + records["text_hash"].astype(np.uint64)


def _common_prefix_lengths(suffixes: np.ndarray) -> np.ndarray:
    """Count the leading labels that each of the sorted ``suffixes`` shares with its predecessor."""
    differences = suffixes["path"][1:] ^ suffixes["path"][:-1]
    shifts = range(0, 64, _LABEL_BITS)
    levels = sum(
        (differences >> np.uint64(shift) == 0).view(np.int8) for shift in shifts
    )
    levels += (differences == 0) & (suffixes["tail"][1:] == suffixes["tail"][:-1])
    return np.append(0, levels)


def _find_repeated_windows(packed: pa.Table, partitioning: _Partitioning) -> pa.Table:
    """Find the occurrences of each window outside the lowest ``doc_id`` that contains it.

    A group holds only some occurrences of a hot window, so those with its lowest id are also
    emitted, with ``repeated`` set to false, for the second pass.
    """
    suffixes = _unpack_records(packed, _SUFFIX)
    suffixes = suffixes.take(np.lexsort((suffixes["tail"], suffixes["path"])))
    node_starts = np.flatnonzero(_common_prefix_lengths(suffixes) < _LEVELS)
    leaf_counts = np.diff(node_starts, append=len(suffixes))
    is_first = suffixes["doc_id"] == np.minimum.reduceat(
        suffixes["doc_id"], node_starts
    ).repeat(leaf_counts)

    first_occurrences = suffixes[is_first]
    keys = _prefix_keys(first_occurrences, _LEVELS)
    is_hot = _is_hot_prefix(keys, partitioning)
    n_groups = np.uint64(partitioning.groups)
    unresolved = _pack_records(
        first_occurrences[is_hot], keys[is_hot] % n_groups, repeated=False
    )

    locations = suffixes[list(_PLACE.names)][~is_first].astype(_PLACE)
    # Sort by document so that the locations compress well.
    locations = locations.take(np.argsort(locations["doc_id"]))
    repeats = _pack_records(locations, _row_hashes(locations) % n_groups, repeated=True)
    return pa.Table.from_batches([repeats, unresolved])


def _merge_windows(packed: pa.Table, window: int) -> pa.Table:
    """Merge each row's overlapping or adjacent repeated windows into maximal spans."""
    locations = _unpack_records(packed, _PLACE)
    locations = locations.take(np.lexsort([locations[name] for name in ROW_KEY]))
    row_offsets = arrays.run_offsets(*(locations[name] for name in ROW_KEY))
    starts = np.sort(arrays.offsets_to_run_ids(row_offsets) << 32 | locations["start"])
    gaps = np.flatnonzero(np.diff(starts) > window)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    spans = arrays.struct_array(
        start=first_starts.astype(np.int32), end=last_starts.astype(np.int32) + window
    )
    spans_by_row = arrays.list_array(
        spans, np.searchsorted(first_starts >> 32, np.arange(len(row_offsets)))
    )
    return pa.table(
        {name: locations[name][row_offsets[:-1]] for name in ROW_KEY}
        | {"spans": spans_by_row}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        n_words, n_kept, texts = [], [], []
        encoded = batch["text"].cast("binary").to_pylist()
        for text, spans in zip(encoded, batch["removed"].to_pylist()):
            words = text.split()
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(words),
            ]
            kept_chunks = [
                words[start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
                if start < end
            ]
            n_words.append(len(words))
            n_kept.append(sum(map(len, kept_chunks)))
            texts.append(b" ".join(map(b" ".join, kept_chunks)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": np.subtract(n_words, n_kept),
                "removed": batch["removed"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )

"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

See Talbot and Osborne, "Smoothed Bloom filter language models" (EMNLP 2007). An n-gram seen c times
is inserted at levels 1 to 1 + floor(log2 c), and its count is read by probing successive levels
until one misses. This uses about two bytes per distinct n-gram. Because of quantized counts and
rare false positives, the probabilities are estimates and may not sum to exactly one.

The filter is sharded according to corpus size. A small enough model is broadcast. Otherwise the
lookup keys are shuffled to the shards, with identical results. Shards are small enough that
collisions on half of a 64-bit key are far rarer than the filter's false positives, so only that
half is shuffled. Unigram keys are shuffled in full because the baseline needs exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import with_scratch_scope, new_scratch_path, scratch_table
from cleanmart.llm import arrays, bloom
from cleanmart.llm.corpus import select_id_and_text, checkpoint_step, total_text_bytes
from cleanmart.llm.words import ngram_fingerprints, split_words

ORDER = 2
MAX_BROADCAST_BYTES = 256 << 20
# Approximate bytes of text per shard, for each n-gram order.
TEXT_BYTES_PER_SHARD = 8 << 20

# Additive smoothing for word counts, used by both the model and its baseline.
PSEUDO_COUNT = 0.1
# A context seen c times is interpolated with lower orders using the weight
# MAX_WEIGHT * c / (c + HALF_WEIGHT_COUNT).
MAX_WEIGHT = 0.8
HALF_WEIGHT_COUNT = 50

SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_START, _END = np.uint64(1), np.uint64(2)
_KEYS_PER_FLUSH = 1 << 21
_PARCEL = "shard bigint, low_halves binary, high_halves binary"
# Each bundle is a large row, so only a few fit in a Parquet row group.
_BUNDLE_FILES = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
_REPLY = "bundle bigint, shard bigint, levels binary, word_counts binary"
_MODEL = """
    shard bigint, filter binary, words binary, word_counts binary,
    tokens bigint, vocabulary bigint"""


class ModelStats(NamedTuple):
    """Model metadata: n-gram order, total token count and vocabulary size."""

    order: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as a checkpointed table with one row per shard.

    Each row holds the Bloom ``filter`` and exact counts of its ``words`` for the unigram baseline.
    """

    table: DataFrame
    shards: int
    size_bytes: int
    totals: ModelStats


class _ModelTables(NamedTuple):
    """In-memory lookup tables for a whole model or a single shard."""

    filter: bloom.ShardedArray
    words: np.ndarray
    word_counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's last level in the Bloom filter before the first miss."""
        shard_ids = bloom.get_shard_ids(keys, len(self.filter.offsets) - 1)
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(1, 64):
            probes = _level_keys(keys[active_idx], level)
            active_idx = active_idx[
                bloom.may_contain(self.filter, shard_ids[active_idx], probes)
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels

    def counts_of_words(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact counts of the unigrams in ``keys``."""
        unigram_keys = keys[_is_unigram(keys)]
        if not len(self.words):
            return np.zeros(len(unigram_keys), np.int64)
        word_idx = np.searchsorted(self.words, unigram_keys) % len(self.words)
        return self.word_counts[word_idx] * (self.words[word_idx] == unigram_keys)


class _NGrams(NamedTuple):
    """The n-grams of a batch of texts, each padded with start tokens and one end token.

    ``keys[n - 1, i]`` is the n-gram that ends at position i. ``tokens`` holds the positions of
    words and end tokens, grouped into texts by ``offsets``.
    """

    keys: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


@arrays.in_small_batches
def train_language_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model by counting n-grams of up to ``order`` tokens, including in duplicate rows.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text contributes only the end token. Empty input returns an empty model.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts = select_id_and_text(docs).select("text")
    shards = total_text_bytes(texts) * order // TEXT_BYTES_PER_SHARD + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate counts across texts to reduce the shuffle volume of frequent words."""
        buffer: list[np.ndarray] = []
        for batch in arrays.rebatch_by_text_size(batches):
            buffer.append(_ngram_occurrences(_extract_ngrams(batch["text"], order)))
            if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                yield _pack_counts(np.concatenate(buffer), shards)
                buffer.clear()
        if buffer:
            yield _pack_counts(np.concatenate(buffer), shards)

    counts_df = texts.mapInArrow(count_ngrams, f"{_PARCEL}, counts binary")
    model_df = checkpoint_step(
        counts_df.groupBy("shard").applyInArrow(_build_shard, _MODEL), "model"
    )
    shard_bytes = sum(
        F.octet_length(name).cast("bigint")
        for name in ("filter", "words", "word_counts")
    )
    totals = model_df.agg(
        F.sum(shard_bytes), F.sum("tokens"), F.sum("vocabulary")
    ).first()
    size_bytes, n_tokens, vocab_size = (total or 0 for total in totals)
    return LanguageModel(
        model_df, shards, size_bytes, ModelStats(order, n_tokens, vocab_size)
    )


@arrays.in_small_batches
def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score each row, returning the ``SCORES`` schema. ``score`` is the text's log10 probability.

    ``base_score`` is the log10 probability under exact, additively smoothed unigram counts, and
    ``n_known`` counts the tokens seen in training. A null or empty text is scored as a single end
    token, and long texts are not truncated. Scores depend only on the text, so duplicate rows get
    the same score, and null ids and other columns have no effect. Empty input returns no rows.
    """
    can_broadcast = model.size_bytes <= max_broadcast_bytes
    return (_score_by_broadcast if can_broadcast else _score_by_shuffle)(
        select_id_and_text(docs), model
    )


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    stats = model.totals

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _ModelTables(get_filter(), get_words().values, get_counts().values)
        for batch in arrays.rebatch_by_text_size(batches):
            ngrams = _extract_ngrams(batch["text"], stats.order)
            keys, inverse_idx = _distinct_keys(ngrams)
            encoded_counts = _lookup_ngrams(
                keys, tables.levels(keys), tables.counts_of_words(keys)
            )
            yield _compute_scores(
                batch["doc_id"], ngrams, encoded_counts[inverse_idx], stats
            )

    with (
        bloom.broadcast_column(model.table, "filter", model.shards) as get_filter,
        bloom.broadcast_column(model.table, "words", model.shards) as get_words,
        bloom.broadcast_column(
            model.table, "word_counts", model.shards, np.int64
        ) as get_counts,
    ):
        return scratch_table(texts.mapInArrow(score_batches, SCORES), "scores")


@with_scratch_scope("scores")
def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each bundle's distinct n-grams to the model shards for lookup."""
    shards, stats = model.shards, model.totals

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, bundle_texts in zip(batch["bundle"], batch["texts"]):
                keys, _ = _count_keys(
                    _extract_ngrams(bundle_texts.values, stats.order).keys.ravel()
                )
                requests = _pack_by_shard(keys, shards)
                yield requests.append_column(
                    "bundle", pa.repeat(bundle_id, len(requests))
                )

    def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bits = _unpack_values(shard["filter"], np.uint64)
        tables = _ModelTables(
            bloom.ShardedArray(bits, np.array([0, len(bits)])),
            _unpack_values(shard["words"], np.uint64),
            _unpack_values(shard["word_counts"], np.int64),
        )

        def split_by_request(key_col: str, values: np.ndarray) -> pa.Array:
            sizes = pc.binary_length(requests[key_col]).to_numpy() // 4
            return arrays.binary_array(values, arrays.lengths_to_offsets(sizes))

        keys = _unpack_keys(requests)
        return (
            requests.select(["bundle", "shard"])
            .append_column(
                "levels", split_by_request("low_halves", tables.levels(keys))
            )
            .append_column(
                "word_counts",
                split_by_request("high_halves", tables.counts_of_words(keys)),
            )
        )

    def score_bundle(bundle: pa.Table, replies: pa.Table) -> pa.Table:
        ngrams = _extract_ngrams(bundle["texts"][0].values, stats.order)
        (keys, inverse_idx), replies = _distinct_keys(ngrams), replies.sort_by("shard")
        levels = _unpack_values(replies["levels"], np.uint8)
        encoded_counts = _lookup_ngrams(
            keys, levels, _unpack_values(replies["word_counts"], np.int64)
        )
        return pa.table(
            _compute_scores(
                bundle["doc_ids"][0].values, ngrams, encoded_counts[inverse_idx], stats
            )
        )

    bundles_df = _bundle_texts(texts)
    # Replicate the shards to spread the lookups when the input is larger than the training corpus.
    n_replicas = (
        bundles_df.count() * arrays.SLICE_BYTES // (shards * TEXT_BYTES_PER_SHARD) + 1
    )
    requests_df = bundles_df.select("bundle", "texts").mapInArrow(
        build_requests, f"{_PARCEL}, bundle bigint"
    )
    requests_df = requests_df.withColumn(
        "copy", (F.col("bundle") % n_replicas).cast("int")
    )
    replicas_df = model.table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    cogrouped = requests_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    replies_df = checkpoint_step(cogrouped.applyInArrow(query_shard, _REPLY), "replies")
    return (
        bundles_df.groupBy("bundle")
        .cogroup(replies_df.groupBy("bundle"))
        .applyInArrow(score_bundle, SCORES)
    )


def _bundle_texts(texts: DataFrame) -> DataFrame:
    """Pack each batch of consecutive texts into one row, materialized to keep ``bundle`` ids stable."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            list_columns = [
                arrays.list_array(column, [0, len(batch)]) for column in batch.columns
            ]
            yield pa.record_batch(list_columns, ["doc_ids", "texts"])

    packed_df = texts.mapInArrow(
        pack_batches, "doc_ids array<bigint>, texts array<string>"
    )
    bundles_df = packed_df.withColumn("bundle", F.monotonically_increasing_id())
    path = new_scratch_path(texts.sparkSession, "bundles")
    bundles_df.write.options(**_BUNDLE_FILES).parquet(path)
    return texts.sparkSession.read.schema(bundles_df.schema).parquet(path)


def _extract_ngrams(texts: pa.Array, order: int) -> _NGrams:
    words = split_words(texts, lower=True)
    lengths = np.diff(words.offsets) + 1
    padded_offsets = arrays.lengths_to_offsets(lengths + order)
    token_idx = arrays.spans(padded_offsets[:-1] + order, lengths)
    sequence = np.full(padded_offsets[-1], _START)
    sequence[token_idx] = np.insert(words.fingerprints(), words.offsets[1:], _END)

    keys = np.stack(
        [np.roll(ngram_fingerprints(sequence, n + 1), n) for n in range(order)]
    )
    # The lowest bit flags unigrams, which the baseline also needs.
    keys &= ~np.uint64(1)
    keys[0, token_idx] |= np.uint64(1)
    return _NGrams(keys, token_idx, arrays.lengths_to_offsets(lengths))


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64(1) == 1


def _ngram_occurrences(ngrams: _NGrams) -> np.ndarray:
    """Return the n-grams that end at a token, plus the contexts of each text's first token."""
    context_idx = ngrams.tokens[ngrams.offsets[:-1]] - 1
    return np.concatenate(
        [ngrams.keys[:, ngrams.tokens], ngrams.keys[:-1, context_idx]], axis=None
    )


def _distinct_keys(ngrams: _NGrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct ``ngrams.keys``."""
    keys, inverse_idx = np.unique(ngrams.keys, return_inverse=True)
    return keys, inverse_idx.reshape(ngrams.keys.shape)


def _count_keys(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``occurrences`` in place."""
    occurrences.sort()
    runs = arrays.run_offsets(occurrences)
    return occurrences[runs[:-1]], np.diff(runs).astype(np.uint32)


def _pack_by_shard(
    sorted_keys: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack keys into one ``_PARCEL`` row per shard, with its slices of ``columns`` as binary values."""
    shard_ids = bloom.get_shard_ids(sorted_keys, shards)
    unigram_idx = np.flatnonzero(_is_unigram(sorted_keys))
    offsets = arrays.run_offsets(shard_ids)
    high_halves = (sorted_keys[unigram_idx] >> np.uint64(32)).astype(np.uint32)
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]],
            "low_halves": arrays.binary_array(sorted_keys.astype(np.uint32), offsets),
            "high_halves": arrays.binary_array(
                high_halves, np.searchsorted(unigram_idx, offsets)
            ),
            **{
                name: arrays.binary_array(values, offsets)
                for name, values in columns.items()
            },
        }
    )


def _unpack_keys(parcels: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Unpack shard-local keys: all 64 bits for unigrams and the low 32 bits for longer n-grams."""
    keys = _unpack_values(parcels["low_halves"], np.uint32).astype(np.uint64)
    high_halves = _unpack_values(parcels["high_halves"], np.uint32).astype(np.uint64)
    keys[_is_unigram(keys)] |= high_halves << np.uint64(32)
    return keys


def _unpack_values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _pack_counts(occurrences: np.ndarray, shards: int) -> pa.RecordBatch:
    keys, counts = _count_keys(occurrences)
    return _pack_by_shard(keys, shards, counts=counts)


def _level_keys(keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return keys.astype(np.uint32) ^ arrays.mix64(np.atleast_1d(levels))


def _build_shard(
    key: tuple[pa.Scalar, ...], parcels: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard, merging counts incrementally so memory scales with its distinct n-grams."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in parcels:
        keys = np.concatenate([keys, _unpack_keys(batch)])
        counts = np.concatenate([counts, _unpack_values(batch["counts"], np.uint32)])
        sort_idx = np.argsort(keys)
        starts = arrays.run_offsets(keys[sort_idx])[:-1]
        keys = keys[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)

    levels = np.frexp(counts)[1]
    filter_keys = _level_keys(
        np.repeat(keys, levels), arrays.spans(np.ones_like(counts), levels)
    )
    unigram_mask = _is_unigram(keys)
    yield pa.record_batch(
        {
            "shard": [key[0].as_py()],
            "filter": [bloom.build_filter(filter_keys).tobytes()],
            "words": [keys[unigram_mask].tobytes()],
            "word_counts": [counts[unigram_mask].tobytes()],
            "tokens": [int(counts[unigram_mask].sum())],
            "vocabulary": [int(unigram_mask.sum())],
        }
    )


def _lookup_ngrams(
    keys: np.ndarray, levels: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Encode each key's level in the low 8 bits and, for unigrams, its exact count in the rest."""
    encoded_counts = levels.astype(np.int64)
    encoded_counts[_is_unigram(keys)] += word_counts << 8
    return encoded_counts


def _compute_scores(
    doc_ids: pa.Array, ngrams: _NGrams, encoded_counts: np.ndarray, stats: ModelStats
) -> pa.RecordBatch:
    """Interpolate the relative frequencies of all orders, giving frequent contexts more weight."""
    token_idx = ngrams.tokens
    levels = encoded_counts & 255
    word_counts = encoded_counts[0, ngrams.tokens] >> 8
    # Estimate each level's count as the geometric mean of its lower and upper bounds.
    min_counts = np.floor(2.0 ** (np.arange(64) - 1))
    level_counts = np.sqrt(min_counts * np.maximum(2 * min_counts - 1, 0))

    smoothed_total = stats.tokens + PSEUDO_COUNT * (stats.vocabulary + 1)
    probability = (
        np.minimum(level_counts[levels[0, token_idx]], stats.tokens) + PSEUDO_COUNT
    ) / smoothed_total
    for n in range(1, stats.order):
        # An n-gram can't be more frequent than its prefix or suffix, so capping its level removes
        # most false positives.
        lower_order = levels[n - 1]
        levels[n, token_idx] = np.minimum(
            levels[n, token_idx],
            np.minimum(lower_order[token_idx], lower_order[token_idx - 1]),
        )
        context_counts = level_counts[lower_order[token_idx - 1]]
        weight = MAX_WEIGHT * context_counts / (context_counts + HALF_WEIGHT_COUNT)
        probability += weight * (
            level_counts[levels[n, token_idx]] / np.maximum(context_counts, 1)
            - probability
        )

    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": arrays.run_sums(word_counts > 0, ngrams.offsets),
            "base_score": arrays.run_sums(
                np.log10((word_counts + PSEUDO_COUNT) / smoothed_total), ngrams.offsets
            ),
            "score": arrays.run_sums(np.log10(probability), ngrams.offsets),
        }
    )

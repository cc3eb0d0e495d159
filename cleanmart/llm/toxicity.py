"""Detect toxic passages as maximal scoring segments of token log-odds.

A token's log-odds compare its document frequency in toxic and clean training texts. Its Dirichlet
prior is centred on the estimate for its stem, which in turn backs off to a shorter stem, so unseen
inflections of a known word are recognised. Tokens whose log-odds exceed a margin score the excess,
and all others get a small penalty. A linear scan then finds every maximal segment, and a Gumbel
distribution fitted to clean texts gives each one's surprise (negative log E-value) for the text's
length. This is repeated for several margins, to cover anything from many mildly toxic words to a
single highly toxic one, and logistic regression maps the summed surprises to a probability. The
Gumbel distributions and the regression are fitted on out-of-fold scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_scope, scratch_table
from cleanmart.llm import arrays
from cleanmart.llm.corpus import select_id_and_text, text_or_empty
from cleanmart.llm.segments import GumbelParams, Segments, fit_gumbel, maximal_segments
from cleanmart.llm.words import WordSpans, find_words

THRESHOLD = 0.7
MAX_LABELS = 25_000
MAX_FEATURES = 500_000
# Maximum E-value of a significant passage: the number of passages expected to score at least as
# high by chance in a text of the same length.
SIGNIFICANCE = 0.05

STEM_BYTES = (3, 4, 5, 6, 7, 8)
# The weight of each Dirichlet prior, as a pseudo-count of documents.
PRIOR_STRENGTH = 4.0
MARGINS = (1.0, 1.5, 2.0, 2.5, 3.0)
# Scores are quantised to multiples of this. A token below the margin is penalised by one unit.
SCORE_UNIT = 0.005
FOLDS = 5
WEIGHT_PENALTY = 2.0

PASSAGE_SCHEMA = "struct<start: bigint, end: bigint, score: double, e_value: double>"


class Calibration(NamedTuple):
    """Gumbel parameters for each of ``MARGINS``, and logistic regression weights (intercept last)."""

    laws: list[GumbelParams]
    weights: np.ndarray
    # Index of the margin that predicts best on its own. Only its passages are reported.
    telling: int


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, per-feature and total (clean, toxic) text counts, and calibration."""

    features: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    calibration: Calibration


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labels`` documents are sampled by hash, and the model keeps the ``max_features``
    most frequent words and stems. These limits bound all collected and broadcast data. Null labels
    and ids are ignored, conflicting labels resolve to toxic, only one text is used per id, and
    duplicate texts count once. With no labels, every text scores 0.5.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    examples = scratch_table(
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS))),
        "examples",
    )
    features, counts, totals = _count_by_fold(examples, max_features)
    fold_counts = docs.sparkSession.sparkContext.broadcast((features, counts, totals))
    calibration = _calibrate(examples, fold_counts)
    fold_counts.destroy()
    return ToxicityModel(features, counts.sum(axis=0), totals.sum(axis=0), calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    A passage has the token positions ``start`` and ``end``, a ``score`` and an ``e_value``. A null
    or empty text scores the same as a single non-toxic word, and long texts are not truncated.
    Scores depend only on the text, so duplicate rows get the same score, and null ids and other
    columns have no effect. Empty input returns no rows.
    """
    scored = select_id_and_text(docs).withColumn(
        "verdict", _predict_toxicity(docs, model)
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.counts, model.totals)
    )
    calibration = model.calibration

    def predict(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        log_odds = _log_odds(tokens, *broadcast_counts.value)
        segments_by_margin = [
            _find_segments(log_odds, tokens, margin) for margin in MARGINS
        ]
        evidence = _compute_evidence(segments_by_margin, tokens, calibration.laws)

        segments = segments_by_margin[calibration.telling]
        gumbel = calibration.laws[calibration.telling]
        surprise = gumbel.surprise(
            segments.score, np.diff(tokens.offsets)[segments.sequence]
        )
        is_significant = surprise >= -np.log(SIGNIFICANCE)
        text_idx, start, end, score = (column[is_significant] for column in segments)
        passages = arrays.struct_array(
            start=start - tokens.offsets[text_idx],
            end=end - tokens.offsets[text_idx],
            score=score,
            e_value=np.exp(-surprise[is_significant]),
        )
        return arrays.struct_array(
            score=_sigmoid(
                evidence @ calibration.weights[:-1] + calibration.weights[-1]
            ),
            passages=arrays.list_array(
                passages, np.searchsorted(text_idx, np.arange(len(texts) + 1))
            ),
        )

    return_type = f"struct<score: double, passages: array<{PASSAGE_SCHEMA}>>"
    return arrays.make_text_udf(predict, return_type)(text_or_empty())


def _tokenize(texts: pa.Array) -> WordSpans:
    """Split texts into lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    in_word = np.arange(256) >= 128
    in_word[list((string.ascii_lowercase + string.digits).encode())] = True
    data, offsets = arrays.raw_bytes(pc.utf8_lower(texts))
    return find_words(data, offsets, in_word.take(data))


def _features(tokens: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of stem and full-token hashes per distinct token, and each token's row index.

    The hash is 0 where the stem length exceeds the token length.
    """
    encoded = pc.dictionary_encode(pa.array(tokens.fingerprints()))
    token_hashes = encoded.dictionary.to_numpy()
    token_rows = encoded.indices.to_numpy()
    occurrence_idx = np.empty(len(token_hashes), np.int64)
    occurrence_idx[token_rows] = np.arange(len(token_rows))
    lengths = tokens.lengths[occurrence_idx]
    prefixes = arrays.read_uint64_prefixes(
        tokens.data, tokens.starts[occurrence_idx], lengths
    )
    stem_hashes = [
        arrays.mix64(prefixes << np.uint64(64 - 8 * n), n) * (lengths >= n)
        for n in STEM_BYTES
    ]
    return np.column_stack([*stem_hashes, token_hashes]), token_rows


def _log_odds(
    tokens: WordSpans, features: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    hashes, token_rows = _features(tokens)
    doc_counts = np.zeros((*hashes.shape, 2))
    if len(features):
        feature_idx = np.searchsorted(features, hashes) % len(features)
        in_vocabulary = features[feature_idx] == hashes
        doc_counts[in_vocabulary] = counts[feature_idx[in_vocabulary]]
    # To avoid double counting, a stem's prior excludes texts already counted by its longer forms.
    cumulative_max = np.maximum.accumulate(doc_counts[:, ::-1], axis=1)[:, ::-1]
    doc_counts[:, :-1] = cumulative_max[:, :-1] - cumulative_max[:, 1:]

    base_rate = (totals[1] + 1) / (totals.sum() + 2)
    toxic_rate = np.full(len(hashes), base_rate)
    for n_clean, n_toxic in doc_counts.transpose(1, 2, 0):
        toxic_rate = (n_toxic + PRIOR_STRENGTH * toxic_rate) / (
            n_clean + n_toxic + PRIOR_STRENGTH
        )
    toxic_rate = toxic_rate.clip(1e-6, 1 - 1e-6)
    return np.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)[
        token_rows
    ]


def _find_segments(log_odds: np.ndarray, tokens: WordSpans, margin: float) -> Segments:
    quantized_scores = np.maximum(
        np.floor((log_odds - margin) / SCORE_UNIT), -1
    ).astype(np.int64)
    segments = maximal_segments(quantized_scores, tokens.offsets)
    return segments._replace(score=segments.score * SCORE_UNIT)


def _best_scores(segments: Segments, tokens: WordSpans) -> np.ndarray:
    max_scores = np.zeros(len(tokens.offsets) - 1)
    np.maximum.at(max_scores, segments.sequence, segments.score)
    return max_scores


def _compute_evidence(
    segments_by_margin: list[Segments],
    tokens: WordSpans,
    gumbel_params: list[GumbelParams],
) -> np.ndarray:
    """Return ``log1p`` of the summed segment surprise for each text and margin."""
    lengths, sums = np.diff(tokens.offsets), []
    for segments, gumbel in zip(segments_by_margin, gumbel_params, strict=True):
        surprise = gumbel.surprise(segments.score, lengths[segments.sequence])
        # Cap the surprise so a low-scoring segment does not count just because its text is short.
        clipped = surprise.clip(0, gumbel.decay * segments.score)
        sums.append(np.bincount(segments.sequence, clipped, len(lengths)))
    return np.log1p(np.column_stack(sums))


def _count_by_fold(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted features, text counts by (fold, feature, label) and totals by (fold, label)."""
    count_cols = [f"cell_{i}" for i in range(2 * FOLDS)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            tokens = _tokenize(batch["text"])
            hashes, token_rows = _features(tokens)
            features, inverse = np.unique(hashes, return_inverse=True)
            pairs = (
                inverse[token_rows] * len(batch)
                + arrays.offsets_to_run_ids(tokens.offsets)[:, None]
            )
            pairs = np.sort(pairs[hashes[token_rows] != 0])
            feature_idx, text_idx = np.divmod(
                pairs[arrays.run_offsets(pairs)[:-1]], len(batch)
            )
            col_idx = (2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy())[
                text_idx
            ]
            batch_counts = np.bincount(
                col_idx * len(features) + feature_idx,
                None,
                len(count_cols) * len(features),
            )
            columns = [
                features.view(np.int64),
                *batch_counts.reshape(len(count_cols), len(features)),
            ]
            yield pa.record_batch(columns, ["feature", *count_cols])

    schema = ", ".join(f"{name} bigint" for name in ["feature", *count_cols])
    feature_counts = (
        examples.mapInArrow(count_features, schema)
        .groupBy("feature")
        .agg(*[F.sum(name).cast("int").alias(name) for name in count_cols])
        .withColumn("texts", F.expr(" + ".join(count_cols)))
        .filter("texts > 1")
        .orderBy(F.desc("texts"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = feature_counts["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    counts = np.stack([feature_counts[name].to_numpy()[order] for name in count_cols])
    totals = np.zeros((FOLDS, 2), np.int64)
    for fold, label, n_texts in examples.groupBy("fold", "toxic").count().collect():
        totals[fold, label] = n_texts
    return (
        features[order],
        counts.reshape(FOLDS, 2, len(order)).transpose(0, 2, 1),
        totals,
    )


def _score_out_of_fold(
    examples: DataFrame, fold_counts: Broadcast, gumbel_params: list[GumbelParams]
) -> dict[str, np.ndarray]:
    """Compute each example's ``best`` score and ``evidence`` per margin from out-of-fold counts."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts, totals = fold_counts.value
        counts = counts.sum(axis=0, dtype=np.int32) - counts
        totals = totals.sum(axis=0) - totals
        for batch in arrays.rebatch_by_text_size(batches):
            for fold, rows in arrays.group_indices_by_key(batch["fold"].to_numpy()):
                tokens = _tokenize(batch["text"].take(rows))
                log_odds = _log_odds(tokens, features, counts[fold], totals[fold])
                segments_by_margin = [
                    _find_segments(log_odds, tokens, margin) for margin in MARGINS
                ]
                max_scores = [
                    _best_scores(segments, tokens) for segments in segments_by_margin
                ]
                evidence = _compute_evidence(segments_by_margin, tokens, gumbel_params)
                offsets = np.arange(len(rows) + 1) * len(MARGINS)
                yield pa.record_batch(
                    {
                        "toxic": batch["toxic"].take(rows),
                        "length": np.diff(tokens.offsets),
                        "best": arrays.list_array(
                            np.column_stack(max_scores).ravel(), offsets
                        ),
                        "evidence": arrays.list_array(evidence.ravel(), offsets),
                    }
                )

    schema = "toxic int, length bigint, best array<double>, evidence array<double>"
    scored = examples.mapInArrow(score_batches, schema).toArrow()
    return {name: scored[name].to_numpy() for name in ("toxic", "length")} | {
        name: pc.list_flatten(scored[name]).to_numpy().reshape(-1, len(MARGINS))
        for name in ("best", "evidence")
    }


def _calibrate(examples: DataFrame, fold_counts: Broadcast) -> Calibration:
    """Fit the Gumbel distributions on clean examples, then the logistic regression on all."""
    scored = _score_out_of_fold(examples, fold_counts, [GumbelParams()] * len(MARGINS))
    is_clean = scored["toxic"] == 0
    gumbel_params = [
        fit_gumbel(max_scores, scored["length"][is_clean])
        for max_scores in scored["best"][is_clean].T
    ]
    scored = _score_out_of_fold(examples, fold_counts, gumbel_params)
    losses = [
        _fit_logistic(margin_evidence, scored["toxic"])[0]
        for margin_evidence in scored["evidence"].T
    ]
    _, weights = _fit_logistic(scored["evidence"], scored["toxic"])
    return Calibration(gumbel_params, weights, int(np.argmin(losses)))


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression and return (loss, weights). An L2 penalty keeps weights finite."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([*[WEIGHT_PENALTY] * (len(weights) - 1), 0.01])
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + penalty)
    for _ in range(300):
        weights -= inv_hessian_bound @ (
            inputs.T @ (_sigmoid(inputs @ weights) - labels) + penalty @ weights
        )
    logits = inputs @ weights
    return float(np.sum(np.logaddexp(0, logits) - labels * logits)), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

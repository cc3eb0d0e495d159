"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so each distinct set is processed once.
2. Assign each set to LSH buckets using the bands of its HyperMinHash sketch.
3. Compare each bucket member with the bucket's pivot. This connects a large cluster of
   near-duplicates with a number of comparisons that is linear in its size.
4. In buckets that still span several components, compare all cross-component pairs, so the result
   does not depend on the choice of pivots. This runs in tiles, which emit sets rather than pairs.

Candidate pairs are filtered by the collision-corrected Jaccard estimate, then verified against
their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.checkpoints import MeasuredDataFrame, with_scratch_scope, scratch_table
from cleanmart.llm import arrays, hyperminhash
from cleanmart.llm.components import find_local_components, find_connected_components
from cleanmart.llm.corpus import (
    ROW_KEY,
    deduplicate_and_exclude,
    select_id_and_text,
    row_key,
)
from cleanmart.llm.tiles import PLACE_IN_TILE, Tile, compare_tiles, assign_tiles
from cleanmart.llm.words import ngram_fingerprints, split_words
from cleanmart.operators.skew import lookup, salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Probability that a pair exactly at the threshold shares no band. It drops sharply above that.
MISS_RATE = 1e-5
# Prune a pair only if its estimate is this many standard deviations below the threshold.
ESTIMATE_SLACK = 5

_SET_HASH = ["hash_a", "hash_b"]
_PROFILE_COLUMNS = ["doc_id", "n_shingles", "sketch", "text"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their similarity is at least ``threshold``. ``component_id`` is the
    lowest document id in the connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Rows with no words (including null text) or a null
    id are never linked and are kept; a null id gives a null ``component_id``. Rows that share an
    id count as one document, which can be linked through any of its texts. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_components(docs, shingle_words, threshold)
    return assignments.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, deduplicated and with all their columns."""
    duplicates = _assign_components(docs, shingle_words, threshold).filter(
        ~_is_representative()
    )
    return deduplicate_and_exclude(docs, duplicates)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle fingerprints of each text."""
    words = split_words(texts, lower=True)
    fingerprints = words.fingerprints()
    shingles = ngram_fingerprints(fingerprints, shingle_words)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            return sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        return ngram_fingerprints(fingerprints[start:end], max(end - start, 1))[:1]

    offsets = words.offsets.tolist()
    return list(map(get_distinct_shingles, offsets, offsets[1:]))


def _is_representative() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


@arrays.in_small_batches
@with_scratch_scope("near-duplicates")
def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``ROW_KEY``, ``n_shingles`` and ``component_id`` for each row."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Need shingles of at least one word and a threshold above 0, at most 1"
        )
    texts = select_id_and_text(docs).select(*row_key(), "text")
    sketches = scratch_table(_compute_sketches(texts, shingle_words), "sketches")
    first_row = F.min(F.struct(*ROW_KEY, "n_shingles", "sketch")).alias("first")
    distinct_sets = scratch_table(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_SET_HASH)
        .agg(first_row, F.count("*").alias("copies"))
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            *_SET_HASH,
            "copies",
            "first.*",
        ),
        "sets",
    )
    members = scratch_table(_bucket_members(distinct_sets, threshold), "members")
    candidates = distinct_sets.join(
        members.select("set_id").distinct(), "set_id", "left_semi"
    )
    profiles = scratch_table(
        candidates.join(texts, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("set_id", *_PROFILE_COLUMNS),
        "profiles",
    )
    pivot_links = _links_to_pivots(members, profiles, shingle_words, threshold)
    tile_candidates = _find_cross_component_candidates(
        members, profiles, find_connected_components(pivot_links), threshold
    )
    tile_links = _links_in_tiles(tile_candidates, profiles, shingle_words, threshold)
    duplicated_sets = distinct_sets.filter("copies > 1").select(
        *_SET_HASH, F.col("doc_id").alias("original")
    )
    exact_matches = lookup(
        sketches.select("doc_id", *_SET_HASH), duplicated_sets, _SET_HASH, "inner"
    )
    links = pivot_links.union(tile_links).union(
        exact_matches.select("original", "doc_id")
    )
    return _with_component(
        sketches.select(*ROW_KEY, "n_shingles"), find_connected_components(links)
    )


def _with_component(df: DataFrame, components: MeasuredDataFrame) -> DataFrame:
    joined = lookup(
        df, components.project(doc_id="node", component_id="component"), "doc_id"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            hashes = np.concatenate(sets)
            offsets = arrays.lengths_to_offsets(list(map(len, sets)))
            registers = hyperminhash.sketch(hashes, offsets)
            sketch_offsets = np.arange(len(offsets)) * hyperminhash.BUCKETS
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_shingles": np.diff(offsets),
                    "hash_a": arrays.run_sums(hashes, offsets).view(np.int64),
                    "hash_b": arrays.run_sums(arrays.mix64(hashes), offsets).view(
                        np.int64
                    ),
                    "sketch": arrays.binary_array(registers.ravel(), sketch_offsets),
                }
            )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in [*ROW_KEY, "n_shingles", *_SET_HASH]
    )
    return texts.mapInArrow(sketch_batches, f"{bigint_fields}, sketch binary")


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return arrays.raw_bytes(sketches)[0].view("<u2").reshape(-1, hyperminhash.BUCKETS)


def _band_keys(sketches: pa.Array, threshold: float) -> np.ndarray:
    rows_per_band = hyperminhash.rows_per_band(threshold, MISS_RATE)
    chunks = [
        _decode_registers(sketches[row_slice]) for row_slice in arrays.slices(sketches)
    ]
    return np.concatenate(
        [hyperminhash.band_keys(registers, rows_per_band) for registers in chunks]
    )


def _bucket_members(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id``, ``bucket`` and the bucket's ``pivot``, excluding singleton buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _band_keys(batch["sketch"], threshold)
            set_ids = np.repeat(batch["set_id"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"set_id": set_ids, "bucket": keys.ravel()})

    banded = distinct_sets.select("set_id", "sketch").mapInArrow(
        assign_buckets, "set_id bigint, bucket bigint"
    )
    bands = scratch_table(banded, "bands")
    shared_buckets = (
        bands.groupBy("bucket")
        .agg(F.min("set_id").alias("pivot"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup(bands, shared_buckets.drop("members"), "bucket", "inner")


def _min_jaccard_estimate(threshold: float) -> float:
    std_dev = math.sqrt(threshold * (1 - threshold) / hyperminhash.BUCKETS)
    return threshold - ESTIMATE_SLACK * std_dev


def _meets_threshold(
    intersection_sizes: np.ndarray, summed_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Check that the exact Jaccard similarity is at least ``threshold``, in integer arithmetic."""
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    return (
        intersection_sizes * denominator
        >= (summed_sizes - intersection_sizes) * numerator
    )


def _links_to_pivots(
    members: DataFrame, profiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the (pivot, member) document id pairs whose exact similarity meets ``threshold``."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return _meets_threshold(intersection_size, len(left) + len(right), threshold)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for row_slice in arrays.slices(
                input_batch["a_text"], input_batch["b_text"]
            ):
                batch = input_batch[row_slice]
                estimates = hyperminhash.estimate_jaccard(
                    *(_decode_registers(batch[f"{side}_sketch"]) for side in "ab"),
                    *(batch[f"{side}_n_shingles"].to_numpy() for side in "ab"),
                )
                batch = batch.filter(estimates >= _min_jaccard_estimate(threshold))
                sets = (
                    shingle_sets(batch[f"{side}_text"], shingle_words) for side in "ab"
                )
                is_match = pa.array(map(is_similar, *sets), pa.bool_())
                yield batch.select(["a_doc_id", "b_doc_id"]).filter(is_match)

    enriched_pairs = pairs = scratch_table(
        members.filter("pivot != set_id")
        .selectExpr("pivot AS a", "set_id AS b")
        .distinct(),
        "pairs",
    )
    for side in "ba":
        side_profiles = profiles.toDF(
            side, *(f"{side}_{name}" for name in _PROFILE_COLUMNS)
        )
        enriched_pairs = salted_join(
            enriched_pairs, side_profiles, [side], "inner", keys_from=pairs
        )
    return scratch_table(
        enriched_pairs.mapInArrow(verify_pairs, "a_doc_id bigint, b_doc_id bigint"),
        "links",
    )


def _find_cross_component_candidates(
    members: DataFrame,
    profiles: DataFrame,
    components: MeasuredDataFrame,
    threshold: float,
) -> DataFrame:
    """Return, per tile, the sets whose sketch is similar to that of a set in another component."""
    set_components = _with_component(
        profiles.select("set_id", "doc_id"), components
    ).drop("doc_id")
    member_components = members.select("set_id", "bucket").join(
        set_components, "set_id"
    )
    multi_component_buckets = (
        member_components.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component_id")).alias("top"),
            F.sum("count").alias("total"),
        )
        .selectExpr(
            "bucket",
            "top.component_id AS largest",
            "top.count AS n_settled",
            "total - top.count AS n_open",
        )
        .filter("n_open > 0")
    )
    members_to_compare = (
        lookup(
            members.select("set_id", "bucket"),
            multi_component_buckets,
            "bucket",
            "inner",
        )
        .join(set_components, "set_id")
        .join(profiles.select("set_id", "n_shingles", "sketch"), "set_id")
        .withColumn("settled", F.col("component_id") == F.col("largest"))
        .drop("largest")
    )

    def compare_sketches(batch: pa.RecordBatch, tiles: list[Tile]) -> pa.RecordBatch:
        registers = _decode_registers(batch["sketch"])
        sizes, component_ids, buckets = (
            batch[name].to_numpy() for name in ("n_shingles", "component_id", "bucket")
        )
        keys = _band_keys(batch["sketch"], threshold)
        is_candidate = np.zeros(len(batch), bool)
        for left, right in tiles:
            estimates = hyperminhash.estimate_jaccard(
                registers[left, None], registers[right], sizes[left, None], sizes[right]
            )
            may_match = estimates >= _min_jaccard_estimate(threshold)
            is_cross_component = component_ids[left, None] != component_ids[right]
            a, b = (
                np.argwhere(may_match & is_cross_component) + (left.start, right.start)
            ).T
            # A pair may share many buckets. Process it only in the bucket of its first shared band.
            is_first_band = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == buckets[a]
            is_candidate[a[is_first_band]] = is_candidate[b[is_first_band]] = True
        return batch.select(output_cols).filter(is_candidate)

    tiled = assign_tiles(members_to_compare, "set_id")
    output_cols = ["set_id", *PLACE_IN_TILE]
    return compare_tiles(
        tiled, compare_sketches, tiled.select(output_cols).schema.simpleString()
    )


def _links_in_tiles(
    candidates: DataFrame, profiles: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compare full shingle sets within each tile and return a spanning forest of the matches."""

    def compare_shingles(batch: pa.RecordBatch, tiles: list[Tile]) -> pa.RecordBatch:
        sizes = batch["n_shingles"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        roots = doc_ids.copy()
        for tile in tiles:
            texts, start = batch["text"][tile.rows], tile.rows.start
            chunks = (
                shingle_sets(texts[row_slice], shingle_words)
                for row_slice in arrays.slices(texts)
            )
            shingles = np.concatenate(
                [shingle_set for chunk in chunks for shingle_set in chunk]
            )
            row_indices = start + np.arange(len(texts)).repeat(sizes[tile.rows])
            intersection_sizes = tile.in_common(shingles, row_indices)
            a, b = _meets_threshold(
                intersection_sizes,
                sizes[tile.left, None] + sizes[tile.right],
                threshold,
            ).nonzero()
            root_indices = find_local_components(
                a, b + tile.right.start - start, len(texts)
            )
            roots[tile.rows] = doc_ids[tile.rows][root_indices]
        return pa.record_batch({"a": roots, "b": doc_ids}).filter(roots != doc_ids)

    with_texts = candidates.join(profiles.drop("sketch").hint("merge"), "set_id")
    return compare_tiles(with_texts, compare_shingles, "a bigint, b bigint")

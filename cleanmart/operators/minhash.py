"""Approximate similarity self-join using MinHash LSH, for inputs too large for the exact join.

Two texts form a candidate pair when they share a band of MinHash values over their character
trigrams (Broder, "On the Resemblance and Containment of Documents", 1997). Candidates are scored
exactly, so there are no false positives, and texts that are equal after normalization always match.
False negatives are possible for pairs near the cutoff with edits spread evenly across the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cleanmart.checkpoints import checkpoint
from cleanmart.functions.text import sort_words
from cleanmart.operators.candidates import (
    may_match,
    join_on_signature,
    prepare_texts,
    sign_as,
    spread_by_probes,
)
from cleanmart.operators.signatures import SignatureSpec
from cleanmart.operators.similarity import TextNormalizer, verify_pairs
from cleanmart.operators.skew import Expansion

GRAM_LENGTH = 3
# Texts with a trigram Jaccard similarity of 0.5 collide in at least one band 96% of the time.
BANDS = 24
HASHES_PER_BAND = 3


def approx_similar_rows(
    df: DataFrame, column: str, cutoff: int = 85, compare: TextNormalizer = sort_words
) -> DataFrame:
    """Approximate ``similarity.similar_rows``. Deterministic, but may miss a few pairs."""
    texts = spread_by_probes(prepare_texts(df, compare(column), cutoff))
    padding = " " * (GRAM_LENGTH - 1)
    gram_sql = (
        f"substring(concat('{padding}', text, '{padding}'), start, {GRAM_LENGTH})"
    )
    hashes_sql = f"transform(sequence(1, length + {len(padding)}), start -> xxhash64({gram_sql}))"
    band_keys = F.arrow_udf(_band_keys, ArrayType(LongType()))(F.expr(hashes_sql))
    sketches = checkpoint(
        texts.table.df.withColumn("bands", band_keys).drop("row", "text")
    )
    signature_specs = [SignatureSpec({"band": "bands"}, ["band"])]
    index, probes = (
        Expansion(
            sketches, partial(sign_as, side, signature_specs), texts.table.rows * BANDS
        )
        for side in ("long", "short")
    )
    condition = may_match(cutoff, same_length=F.col("long_id") < F.col("short_id"))
    candidates = join_on_signature(index, probes, condition)
    return verify_pairs(candidates, texts, texts, cutoff)


def _band_keys(gram_hashes: pa.Array) -> pa.Array:
    """Compute one LSH key per band for each hash list. Each odd multiplier defines a permutation."""
    hashes = gram_hashes.flatten().to_numpy()
    starts = gram_hashes.offsets.to_numpy()[:-1] - gram_hashes.offsets[0].as_py()
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=(BANDS, HASHES_PER_BAND)) | 1
    )
    keys = [
        sum(np.minimum.reduceat(hashes * multiplier, starts) for multiplier in band)
        for band in multipliers
    ]
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(offsets, np.column_stack(keys).ravel())

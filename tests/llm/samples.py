"""Small test corpora. All text, including offensive language, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.sources.tables import literal_table

Doc = tuple[int | None, str | None]

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tra",
    "vé",
    "ön",
    "Pa",
    "ri",
    "zu",
    "bel",
    "do",
    "ñi",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    facts Facts_ text_hash line lines key position positions count score verdict matches copy rank
    index piece place start length bucket kept component_id n_links node group a b size point
    digest earlier shared bundle _salt _salts _hot with.dot""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int | str, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering text and ID edge cases.

    Includes null, empty, blank, non-ASCII and very long texts, and null, duplicate and
    boundary-value IDs.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "one"),
        (
            9005,
            "ÄÖ İ ß x  😀😀 日本語。 nul\x00byte \x1c\x85 it's  1,000.5 <|endoftext|> \n\n",
        ),
        (9006, generate_text("long", 190_000)),
        (9007, "x" * 30_000),
        (9008, generate_text("twice", 70)),
        (9008, generate_text("twice", 70)),
        (9009, generate_text("first version", 60)),
        (9009, generate_text("second version", 60)),
        (None, generate_text("twice", 70)),
        (None, None),
        (-(2**63), generate_text("lowest", 55)),
        (2**63 - 1, generate_text("lowest", 55)),
    ]


def table(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition document DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        literal_table(spark, docs, "doc_id bigint, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", ascii_lower(text or "") if lower else text or ""
    )


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def lowest_reached(edges: Iterable[Sequence[int]]) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component by merging sets."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

"""Validation and repair of raw text before parsing.

Lines are rows of ``(file_name, line_no, line_text)``, as read by ``sources.text_files``. Repairs
never add, drop or reorder lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.delimited import quote_count
from cleanmart.functions.text import strip
from cleanmart.functions.values import any_of
from cleanmart.operators.columns import drop_incomplete, update_where
from cleanmart.operators.skew import lookup

LINE_KEY = ["file_name", "line_no"]


def fix_header_delimiter(
    lines: DataFrame, old_delimiter: str, new_delimiter: str
) -> DataFrame:
    """Replace the delimiter in the first line of each file only."""
    fixed_header = F.replace("line_text", F.lit(old_delimiter), F.lit(new_delimiter))
    return update_where(lines, F.col("line_no") == 1, "line_text", fixed_header)


def repair_lines(lines: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Apply literal ``replacements`` to every occurrence and flag affected lines as ``repaired``."""
    text = F.col("line_text")
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    needs_repair = any_of(F.col("line_text").contains(old) for old in replacements)
    return lines.withColumns({"line_text": text, "repaired": needs_repair})


def find_unbalanced_quotes(lines: DataFrame) -> DataFrame:
    """Return the lines with an odd number of double quotes."""
    num_quotes = quote_count("line_text")
    return lines.filter(num_quotes % 2 == 1).select(
        *LINE_KEY,
        num_quotes.alias("quote_count"),
        strip("line_text").alias("stripped_text"),
    )


def patch_lines(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Overwrite lines by file name and line number, and add a ``patched`` flag.

    ``patches`` has ``patch_id``, ``file_name``, ``line_no`` and ``new_text``. Each line gets the
    patch with the highest ID. Patches with missing text or no matching line are ignored.
    """
    valid_patches = drop_incomplete(patches, [*LINE_KEY, "new_text"])
    latest_patches = valid_patches.groupBy(*LINE_KEY).agg(
        F.max_by("new_text", "patch_id").alias("new_text")
    )
    updates = {
        "line_text": F.coalesce("new_text", "line_text"),
        "patched": F.isnotnull("new_text"),
    }
    return (
        lookup(lines, latest_patches, LINE_KEY, salt_by="line_no")
        .withColumns(updates)
        .drop("new_text")
    )

"""Data quality reports on manually maintained corrections and on customers duplicated by loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanmart.functions.delimited import quote_count
from cleanmart.operators.columns import drop_incomplete
from cleanmart.operators.frequencies import value_counts
from cleanmart.operators.joins import lookup_values
from cleanmart.operators.lines import LINE_KEY
from cleanmart.operators.skew import lookup
from cleanmart.warehouse.maintenance import find_customer_survivors


def audit_code_corrections(
    dictionary: DataFrame, codes: DataFrame, master: DataFrame
) -> DataFrame:
    """Return each dictionary entry with its ``status`` and the ``row_count`` of its wrong code.

    ``codes`` has the ``feed`` and normalised ``pcode`` of every order. The first applicable status
    is used: undecided, superseded by a later correction, unused, overrides_known if ``wrong_code``
    is in the master, unknown_target if ``right_code`` is not, and otherwise sound.
    """
    join_keys = ["feed", "wrong_code"]
    grouped_corrections = drop_incomplete(dictionary, ["right_code"]).groupBy(
        *join_keys
    )
    entries = lookup(
        dictionary,
        grouped_corrections.agg(F.max("correction_id").alias("latest_id")),
        join_keys,
    )
    entries = lookup(
        entries,
        value_counts(codes, "feed", "pcode").toDF(*join_keys, "row_count"),
        join_keys,
    )
    known_codes = master.select("pcode", F.lit(True)).distinct()
    entries = lookup_values(entries, "wrong_code", known_codes, "wrong_is_known")
    entries = lookup_values(entries, "right_code", known_codes, "right_is_known")
    status = (
        F.when(F.isnull("right_code"), "undecided")
        .when(F.col("correction_id") < F.col("latest_id"), "superseded")
        .when(F.isnull("row_count"), "unused")
        .when(F.col("wrong_is_known"), "overrides_known")
        .when(F.isnull("right_is_known"), "unknown_target")
        .otherwise("sound")
    )
    report = entries.select(*dictionary.columns, status.alias("status"), "row_count")
    return report.fillna(0, "row_count")


def audit_line_patches(patches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each patch's id and line key with its ``status``.

    The first applicable status is used: no_text, no_such_line, superseded by a later patch,
    unchanged, unbalanced if the new text has an odd number of quotes, and otherwise applied.
    """
    grouped_patches = drop_incomplete(patches, ["new_text"]).groupBy(*LINE_KEY)
    latest_patches = grouped_patches.agg(F.max("patch_id").alias("latest_id"))
    target_lines = lookup(
        lines.select(*LINE_KEY, "line_text"), latest_patches, LINE_KEY, "inner"
    )
    status = (
        F.when(F.isnull("new_text"), "no_text")
        .when(F.isnull("line_text"), "no_such_line")
        .when(F.col("patch_id") < F.col("latest_id"), "superseded")
        .when(F.col("new_text") == F.col("line_text"), "unchanged")
        .when(quote_count("new_text") % 2 == 1, "unbalanced")
        .otherwise("applied")
    )
    return lookup(patches, target_lines, LINE_KEY).select(
        "patch_id", *LINE_KEY, status.alias("status")
    )


def find_duplicate_customers(
    customers: DataFrame, facts: DataFrame, cutoff: int = 85
) -> DataFrame:
    """Return the customers ``maintenance.merge_customers`` would merge, with their fact counts."""
    fact_counts = value_counts(facts, "customer_id").toDF("customer_id", "fact_count")
    duplicates = find_customer_survivors(customers, cutoff)
    return duplicates.join(fact_counts, "customer_id", "left").fillna(0, "fact_count")

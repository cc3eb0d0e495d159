"""Corpus table schemas, and helpers for joining per-document results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanmart.checkpoints import scratch_table
from cleanmart.functions.values import unique_column_name
from cleanmart.session import default_settings
from cleanmart.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Ids may be null or duplicated, so rows use a composite key of id and text hash.
ROW_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with other columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> list[Column]:
    """Return the column expressions for a document's ``ROW_KEY``."""
    exprs = [F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty())]
    return [expr.alias(name) for expr, name in zip(exprs, ROW_KEY)]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their task counts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def checkpoint_step(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a ``scratch_table`` and delete its shuffle files immediately.

    Cleanup does not wait for garbage collection, so steps with corpus-sized shuffles do not hold
    their disk space at the same time.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch_table(df, label)


def join_as_struct(
    docs: DataFrame, attributes: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``attributes`` to ``docs`` as a struct column, and return the result and column name.

    ``attributes`` must have one row per ``ROW_KEY``. Duplicate texts have different ids, so they do
    not skew the join. The attributes grow with the corpus and compress so well that Spark
    underestimates their size, so they are never broadcast.
    """
    struct_col = unique_column_name(docs, "facts")
    doc_id, text_hash = row_key()
    join_condition = doc_id.eqNullSafe(F.col(f"{struct_col}.doc_id")) & (
        text_hash == F.col(f"{struct_col}.text_hash")
    )
    struct_df = attributes.select(F.struct(*attributes.columns).alias(struct_col))
    return docs.join(struct_df.hint("merge"), join_condition, how), struct_col


def deduplicate_and_exclude(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``ROW_KEY`` and anti-join ``excluded_keys`` in a single shuffle."""

    def to_key_struct(columns: list) -> Column:
        return F.struct(*columns).cast("struct<doc_id: bigint, text_hash: bigint>")

    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    tie_breaker = F.to_json(F.struct(docs.drop("text")["*"]))
    return (
        docs.withColumn(key_col, to_key_struct(row_key()))
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(
            excluded_keys.select(to_key_struct(ROW_KEY).alias(key_col))
            .distinct()
            .hint("merge"),
            key_col,
            "anti",
        )
        .drop(key_col, row_num_col)
    )

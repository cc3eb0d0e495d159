"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage. All stages but the last
preserve their input columns. They accept empty tables, duplicate rows and nulls in any column;
null text is treated as empty but remains null. Very long texts are not truncated, extra columns
may have any name, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import with_scratch_scope, scratch_scope
from cleanmart.llm.corpus import read_table
from cleanmart.llm.decontamination import drop_contaminated
from cleanmart.llm.line_dedup import strip_common_lines
from cleanmart.llm.near_dedup import drop_near_duplicates
from cleanmart.llm.packing import assemble_sequences, pack_documents
from cleanmart.llm.queries import toxicity_model
from cleanmart.llm.toxicity import drop_toxic
from cleanmart.session import build_session

EOS_TOKEN_ID = 1


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled ones in ``sf_dir``.

    Null and empty texts score as non-toxic, and duplicate rows are kept or dropped together. If
    there are no labels, no rows are dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars``, keeping all rows.

    A text that loses every line becomes empty. Rows that share an id count as one document.
    """
    stripped = strip_common_lines(docs)
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity 0.8).

    Rows with no words or no id are not clustered. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If the benchmark
    is empty, no rows are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence.

    Null or empty text yields only the EOS token, and duplicate rows are packed separately.
    """
    return pack_documents(docs, EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = with_scratch_scope(name)(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Write a corpus as packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="receives the sequences as Parquet; must not exist"
    )
    args = parser.parse_args()
    with scratch_scope():
        chunks = run(build_session(), args.data_dir)
        assemble_sequences(chunks, pad_id=EOS_TOKEN_ID).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

"""Store token ids as ORC files that support parallel reads and lookups by document id.

ORC stores the ids and list lengths as run-length encoded integer streams, in stripes that Spark
reads as separate tasks. Files hold ascending, disjoint ranges of ``doc_id``, so min/max statistics
let a lookup skip nearly all files, stripes and row groups. A Bloom filter per row group rules out
ids that are in range but absent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanmart.llm.arrays import list_array, rebatch_by_text_size
from cleanmart.llm.corpus import select_id_and_text
from cleanmart.llm.tokenizer import broadcast_encoder

SCHEMA = "doc_id bigint, token_ids array<int>"
STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000
BLOOM_FALSE_POSITIVES = 0.01


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with the same
    id are all kept and stored contiguously. Other columns are ignored. Empty input produces a
    directory that reads back as empty. Long texts are stored in a single row without truncation.
    ``path`` must not already exist.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            token_ids = list_array(ids.view("<i4"), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    # Sort before tokenizing, since texts are smaller than their token ids. The text hash lets rows
    # with the same doc_id spread across partitions.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": "true",
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": BLOOM_FALSE_POSITIVES,
    }
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(tokenize, SCHEMA).write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``token_ids``, optionally filtered to ``doc_ids``."""
    tokenized_docs = spark.read.schema(SCHEMA).orc(path)
    return (
        tokenized_docs
        if doc_ids is None
        else tokenized_docs.filter(F.col("doc_id").isin(list(doc_ids)))
    )

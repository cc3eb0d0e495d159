"""Brute-force matching against a candidate list that is cheaper to scan than to probe by index.

An index prunes few candidates for short codes at a low cutoff and has a fixed overhead of several
stages. Instead, a size-limited list is sent to every task, so matching is a narrow transformation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from cleanmart.checkpoints import MeasuredDataFrame
from cleanmart.functions.scores import Scorer
from cleanmart.functions.values import ColumnOrName

# Limits the cost of scoring one name against the whole list to about 0.1 ms.
MAX_SHORTLIST_BYTES = 48_000
_ROWS_AT_A_TIME = 256


@dataclass(frozen=True)
class CandidateList:
    """A small list of candidate rows in priority order, each with its comparison text."""

    rows: pa.Table
    schema: StructType
    texts: list[str]

    @classmethod
    def of(
        cls, table: MeasuredDataFrame, text: Column, order: Sequence[ColumnOrName] = ()
    ) -> CandidateList | None:
        """Collect the rows with a non-null ``text``, or return None if ``table`` is too large."""
        if table.size_bytes > MAX_SHORTLIST_BYTES or not table.is_small:
            return None
        candidates_df = table.df.withColumn("_text", text).dropna(subset="_text")
        rows = candidates_df.orderBy(*order, "_text").limit(table.rows).toArrow()
        return cls(
            rows.drop_columns("_text"), table.df.schema, rows["_text"].to_pylist()
        )

    def match(
        self, df: DataFrame, text: Column, cutoff: int, best_only: bool
    ) -> DataFrame:
        """Join each row of ``df`` to all matching candidates, or only the best, and add ``score``."""
        schema = (
            StructType([*df.schema, *self.schema]).add("score", "double").toNullable()
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(self.texts)
            for batch in batches:
                for start in range(0, len(batch), _ROWS_AT_A_TIME):
                    chunk = batch.slice(start, _ROWS_AT_A_TIME)
                    scores = np.stack(
                        [scorer.ratios(text) for text in chunk["_text"].to_pylist()]
                    )
                    is_match = scores >= cutoff
                    if best_only:
                        is_match &= np.arange(len(self.texts)) == scores.argmax(
                            1, keepdims=True
                        )
                    row_indices, candidate_indices = np.nonzero(is_match)
                    sides = chunk.drop_columns("_text").take(
                        row_indices
                    ), self.rows.take(candidate_indices)
                    columns = [
                        *sides[0].columns,
                        *sides[1].columns,
                        pa.array(scores[is_match]),
                    ]
                    yield from pa.table(columns, schema.names).to_batches()

        input_df = df.withColumn("_text", text).dropna(subset="_text")
        return (input_df if self.texts else input_df.limit(0)).mapInArrow(
            match_batches, schema
        )

"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.session import default_settings

# Text is processed in slices of about this size to bound a task's temporary memory usage.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_RATIO_64) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    offsets = run_offsets(downcast_keys[order])
    for start, end in zip(offsets, offsets[1:]):
        yield int(keys[order[start]]), order[start:end]


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTES.take(lengths, mode="clip")


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of fixed-width values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def slices(*texts: pa.Array) -> Iterator[slice]:
    """Return slices covering about ``SLICE_BYTES`` of text each, split on row boundaries."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in texts
    )
    offsets = run_offsets(np.cumsum(sizes) // SLICE_BYTES).tolist()
    return map(slice, offsets, offsets[1:])


def rebatch_by_text_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for rows in slices(batch["text"]):
            yield batch[rows]


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a ``kernel`` that maps a slice of texts to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[rows]) for rows in slices(texts)])

    return F.arrow_udf(apply, return_type)


def in_small_batches[Result](job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a DataFrame job to cap Arrow batches at a few slices, limiting worker memory."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, /, *args: Any, **kwargs: Any) -> Result:
        batch_conf = {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)
        }
        with default_settings(df.sparkSession, batch_conf):
            return job(df, *args, **kwargs)

    return wrapper

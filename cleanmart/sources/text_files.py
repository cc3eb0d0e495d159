"""Read and write UTF-8 text files as rows of ``(file_name, line_no, line_text)``.

``file_name`` is the path relative to the input directory. Files of any size are read and written in
parallel. Tasks cannot share a physical file, so each output file is a directory of consecutive
chunks, ``file_name=<name>/first_line=<n>/``. Names that are unsafe in a directory name are hashed,
and the originals are stored in the ``_names`` table. Both chunked and plain files can be read.
"""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cleanmart.checkpoints import BYTES_PER_FIELD, MeasuredDataFrame, scratch_table
from cleanmart.filesystem import (
    IN_PROGRESS_SUFFIX,
    find_hidden_paths,
    resolve_hadoop_path,
)
from cleanmart.operators.ordering import row_index_in_partition, running_total
from cleanmart.operators.skew import lookup
from cleanmart.sources.tables import literal_table, stream_reader

logger = logging.getLogger(__name__)

_TEXT_SCHEMA = "value string"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CHUNK_PATH = re.compile(r"(.*)file_name=([^/]+)/first_line=(\d+)/[^/]+", re.DOTALL)
_NAMES_TABLE = "_names"
_HASHED = "~"
# Escaping can triple a name's length, and directory names are limited to 255 bytes.
_MAX_NAME_BYTES = 80
# Hash partitioning only balances the load if each task gets many chunks.
_CHUNKS_PER_TASK = 16
_MIN_CHUNK_LINES = 20_000


class _InputSplit(NamedTuple):
    """Consecutive lines scanned by one task. The first four fields sort splits in line order."""

    folder: str
    file_name: str
    first_line: int
    start: int
    path: str
    lines: int
    first_slot: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory. Lines are numbered from 1 per file and may end in LF or CRLF."""
    return number_lines(scan_lines(spark, path)).drop("row_no")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` and its ``origin``, to be parsed row by row before ``number_lines``."""
    text = spark.read.schema(_TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    return _with_origin(text, path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream new files from a directory, in the same format as ``scan_lines``."""
    text = stream_reader(spark, _TEXT_SCHEMA).text(path, recursiveFileLookup=True)
    return _with_origin(text, path)


def number_lines(
    scanned_df: DataFrame,
    save: Callable[[DataFrame], DataFrame] = partial(scratch_table, label="lines"),
) -> DataFrame:
    """Replace the ``origin`` of all scanned lines with ``file_name``, ``line_no`` and ``row_no``.

    ``row_no`` is a global row number across files, ordered by file name. A scan preserves line
    order within a split, so both numbers can be derived from row IDs once these are materialized.
    One count per split is collected to the driver, which already tracks splits to plan the scan.
    """
    spark = scanned_df.sparkSession
    materialized_df = save(
        scanned_df.withColumn("slot", F.monotonically_increasing_id())
    )
    split_stats = (
        materialized_df.groupBy("origin").agg(F.count("*"), F.min("slot")).collect()
    )
    offsets = list(_compute_split_offsets(sorted(_resolve_splits(spark, split_stats))))
    schema = (
        "path string, start bigint, file_name string, to_line bigint, to_row bigint"
    )
    size = sum(
        len((path + name).encode()) + 5 * BYTES_PER_FIELD
        for path, _, name, *_ in offsets
    )
    offset_lookup = MeasuredDataFrame(
        literal_table(spark, offsets, schema), len(offsets), size
    )
    keyed_df = materialized_df.select("*", "origin.path", "origin.start")
    return lookup(keyed_df, offset_lookup, ["path", "start"], salt_by="slot").select(
        "file_name",
        (F.col("slot") + F.col("to_line")).alias("line_no"),
        (F.col("slot") + F.col("to_row")).alias("row_no"),
        *scanned_df.drop("origin").columns,
    )


def with_position(lines: DataFrame, name: str) -> DataFrame:
    """Add a unique numeric sort key that orders stored lines by file name, then line number."""
    max_lines_df = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    totals_df = running_total(max_lines_df, ["file_name"], "lines", "total")
    offsets_df = totals_df.selectExpr("file_name", "total - lines AS _earlier")
    joined_df = lookup(lines, offsets_df, "file_name", salt_by="line_no")
    return joined_df.withColumn(name, F.col("_earlier") + F.col("line_no")).drop(
        "_earlier"
    )


def write_lines(
    lines: DataFrame, path: str, mode: str = "overwrite", files: DataFrame | None = None
) -> None:
    """Write complete files in line order, so that they round-trip through ``read_lines``.

    If a materialized table of ``file_name`` and ``line_count`` is available, pass it as ``files``.
    That avoids two passes over the lines: one to size the chunks and one to list the file names.
    """
    df = lines.select(_folder_name().alias("file_name"), "line_no", "line_text")
    chunks = (
        _chunk_by_sampling(df) if files is None else _chunk_by_line_number(df, files)
    )
    # Readers strip one BOM from the start of a chunk, so double any that is part of the data.
    text = F.col("line_text")
    has_bom = (F.col("line_no") == F.col("first_line")) & text.startswith(
        _BYTE_ORDER_MARK
    )
    output_df = (
        chunks.withColumn(
            "line_text", F.concat_ws("", F.when(has_bom, _BYTE_ORDER_MARK), text)
        )
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .drop("line_no")
    )

    def write_chunks(chunks_df: DataFrame, mode: str) -> None:
        writer = chunks_df.write.options(
            maxRecordsPerFile=0, partitionOverwriteMode="static"
        )
        writer.mode(mode).partitionBy("file_name", "first_line").text(path)

    files_df = lines.filter(F.col("line_no") == 1) if files is None else files
    names_df = files_df.select(_folder_name().alias("folder"), "file_name")
    hashed_names_df = names_df.filter("folder != file_name")
    if hashed_names_df.isEmpty():
        write_chunks(output_df, mode)
    else:
        # Write the name mapping first, so a streaming reader can resolve every chunk it sees.
        write_chunks(output_df.limit(0), mode)
        hashed_names_df.write.parquet(f"{path}/{_NAMES_TABLE}", mode="append")
        write_chunks(output_df, "append")


def _chunk_by_sampling(lines: DataFrame) -> DataFrame:
    """Range-partition lines into chunks and add each chunk's ``first_line``."""
    # Only a partition's first file can continue from an earlier one; the others start at line 1.
    first_line = F.greatest(F.col("line_no") - row_index_in_partition(), F.lit(1))
    return (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .withColumn("first_line", first_line)
    )


def _chunk_by_line_number(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Like ``_chunk_by_sampling``, but assign lines to fixed-size chunks by line number."""
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_lines = files.agg(F.sum("line_count")).first()[0] or 0
    chunk_size = max(
        total_lines // (num_partitions * _CHUNKS_PER_TASK), _MIN_CHUNK_LINES
    )
    first_line = F.col("line_no") - (F.col("line_no") - 1) % chunk_size
    return lines.withColumn("first_line", first_line).repartition(
        "file_name", "first_line"
    )


def _folder_name() -> Column:
    """Return the partition value for ``file_name``, hashing names that are unsafe to use as is.

    Spark's reserved names for in-progress uploads and null partitions both end in an underscore.
    """
    name = F.col("file_name")
    is_safe = F.octet_length(name).between(1, _MAX_NAME_BYTES) & ~name.endswith("_")
    return F.when(is_safe & ~name.startswith(_HASHED), name).otherwise(
        F.concat(F.lit(_HASHED), F.md5(name))
    )


def _with_origin(text: DataFrame, path: str) -> DataFrame:
    """Add an ``origin`` struct with the file path, split offset and base directory depth."""
    _reject_hidden_files(text.sparkSession, path)
    parts = (
        resolve_hadoop_path(text.sparkSession, path)[1]
        .toUri()
        .getPath()
        .rstrip("/")
        .split("/")
    )
    depth = len(
        list(itertools.takewhile(lambda part: not set(part) & set("*?[{"), parts))
    )
    return text.selectExpr(
        f"""named_struct(
            'path', _metadata.file_path, 'start', _metadata.file_block_start, 'depth', {depth}
        ) AS origin""",
        "value AS line_text",
    )


def _reject_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise on hidden files, which Spark would silently skip. In-progress uploads only warn."""
    names_suffix = f"/{_NAMES_TABLE}"
    hidden = [
        entry
        for entry in find_hidden_paths(spark, path)
        if not entry.endswith(names_suffix)
    ]
    if uploading := [entry for entry in hidden if entry.endswith(IN_PROGRESS_SUFFIX)]:
        logger.warning(
            "Left for a later run, as they are still being copied: %s", uploading
        )
    if unreadable := [entry for entry in hidden if entry not in uploading]:
        raise ValueError(
            f"Spark cannot read names that begin with _ or a dot; rename {unreadable}"
        )


def _resolve_splits(spark: SparkSession, counted: list[Row]) -> Iterator[_InputSplit]:
    """Resolve each input split to its logical file and chunk."""
    names_by_hash: dict[str, str] = {}
    for (path, start, depth), count, first_id in counted:
        parts = unquote(urlsplit(path).path).split("/")
        name = "/".join(parts[depth:] or parts[-1:])
        first_line = 1
        if chunk_match := _CHUNK_PATH.fullmatch(name):
            partition_value = unquote(chunk_match[2])
            first_line = int(chunk_match[3])
            if (
                partition_value.startswith(_HASHED)
                and partition_value not in names_by_hash
            ):
                base_dir = _CHUNK_PATH.fullmatch(unquote(path))[1]
                names_by_hash.update(
                    spark.read.parquet(base_dir + _NAMES_TABLE).collect()
                )
            name = chunk_match[1] + names_by_hash.get(partition_value, partition_value)
        yield _InputSplit(
            "/".join(parts[:depth]), name, first_line, start, path, count, first_id
        )


def _compute_split_offsets(
    splits: list[_InputSplit],
) -> Iterator[tuple[str, int, str, int, int]]:
    """Yield each split's offsets for converting ``slot`` to ``line_no`` and ``row_no``."""
    row_no = 1
    for (_, name), file_splits in itertools.groupby(
        splits, key=attrgetter("folder", "file_name")
    ):
        line_no = 1
        for split in file_splits:
            if split.start == 0:
                if split.first_line < line_no:
                    raise ValueError(
                        f"Line {split.first_line} of {name} is there twice"
                    )
                line_no = split.first_line
            first_id = split.first_slot
            yield split.path, split.start, name, line_no - first_id, row_no - first_id
            line_no += split.lines
            row_no += split.lines

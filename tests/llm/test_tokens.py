"""Tests for the caching encoder, ORC token files and sequence packing."""

import functools
import itertools
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from cleanmart.filesystem import resolve_hadoop_path
from cleanmart.llm import packing
from cleanmart.llm.token_files import read_token_files, write_token_files
from cleanmart.llm.tokenizer import DEFAULT_TOKENIZER, Encoder
from cleanmart.sources.tables import literal_table
from tests.helpers import records, rows, session_settings
from tests.llm.samples import make_edge_case_docs, generate_text, table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sa1é\x00\x1c\x85    　日😀",
    "  ",
    "<|endoftext|>",
    "re",
]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@functools.cache
def definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@functools.cache
def library(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_str(definition(name))


@functools.cache
def encoder(name):
    return Encoder(definition(name), cache_bits=6)


@functools.cache
def ids_of(text, name=DEFAULT_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    for _ in range(2):
        ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [ids_of(text, name) for text in texts]


def make_corpus():
    return [
        (i * 7 % 300, generate_text(i, i)) for i in range(300)
    ] + make_edge_case_docs()


@pytest.fixture(scope="module")
def token_folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "orc"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(table(spark, make_corpus()), str(output_dir), end_id=0)
    return output_dir


def test_token_files_round_trip(spark, token_folder):
    actual = Counter(
        (i, tuple(ids)) for i, ids in rows(read_token_files(spark, str(token_folder)))
    )
    assert actual == Counter(
        (doc_id, (*ids_of(text), 0)) for doc_id, text in make_corpus()
    )


def test_pyarrow_reads_doc_ids_in_ascending_order(token_folder):
    files = sorted(token_folder.glob("*.orc"))
    doc_ids = [
        i
        for file in files
        for i in orc.read_table(file, ["doc_id"])["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert doc_ids == [
        None,
        None,
        *sorted(i for i, _ in make_corpus() if i is not None),
    ]


def test_stripes_have_run_length_encoding_indexes_and_bloom_filters(
    spark, token_folder
):
    orc_file = getattr(spark._jvm, "org.apache.orc.OrcFile")
    _, path = resolve_hadoop_path(spark, str(min(token_folder.glob("*.orc"))))
    reader = orc_file.createReader(
        path, orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    )
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    for expected in (
        "kind: BLOOM_FILTER_UTF8 column: 1",
        "kind: ROW_INDEX column: 1",
        "DIRECT_V2",
    ):
        assert expected in footer


def test_doc_id_filter_uses_predicate_pushdown(spark, token_folder, capsys):
    result = read_token_files(spark, str(token_folder), [14, 5000])
    result.explain("formatted")
    assert "In(doc_id, [14,5000])" in capsys.readouterr().out
    assert rows(result) == [(14, [*ids_of(generate_text(2, 2)), 0])]


def test_empty_tables(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path / "orc"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "orc")).isEmpty()
    assert packing.pack_documents(table(spark, []), end_id=1).isEmpty()


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not expected or min(expected) + length > 20:
            expected.append(0)
        expected[expected.index(min(expected))] += length

    plan = packing.plan_packs(histogram, 20)
    sequence_lengths = Counter()
    for step, end_rank in zip(
        plan, [*(s.first_rank for s in plan[1:]), sum(histogram.values())]
    ):
        for chunk_index in range(end_rank - step.first_rank):
            sequence_index, copy_index = divmod(chunk_index, step.copies)
            assert (
                sequence_lengths[step.first_sequence + sequence_index]
                == step.offset + copy_index * step.length
            )
            sequence_lengths[step.first_sequence + sequence_index] += step.length
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    assert len(packing.plan_packs(dict.fromkeys(range(1, 2049), 10**12), 2048)) < 5000


def test_packed_sequences_contain_every_token_exactly_once(spark):
    packed = packing.pack_documents(table(spark, make_corpus()), end_id=1, capacity=512)
    chunks = sorted(records(packed), key=lambda chunk: chunk["offset"])
    expected = Counter()
    for doc_id, text in make_corpus():
        ids = np.array([*ids_of(text), 1], "<u4")
        for start in range(0, len(ids), 512):
            expected[doc_id, start, len(ids), ids[start : start + 512].tobytes()] += 1
    assert expected == Counter(
        rows(packed.select("doc_id", "start", "doc_tokens", "token_ids"))
    )

    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert len(sequences[chunk["sequence_id"]]) == 4 * chunk["offset"]
        sequences[chunk["sequence_id"]] += chunk["token_ids"]
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(chunk["length"] for chunk in chunks) > 0.98 * 512 * len(sequences)

    for row in records(packing.assemble_sequences(packed, pad_id=9, capacity=512)):
        padding = 0 if row["n_tokens"].bit_count() == 1 else 512 - row["n_tokens"]
        assert padding >= 0
        assert row["token_ids"] == sequences[row["sequence_id"]] + b"\t\0\0\0" * padding


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packing_rejects_invalid_chunk_length(spark, length):
    chunks = literal_table(spark, [(1, 0, length)], "doc_id int, start int, length int")
    with pytest.raises(ValueError):
        packing.pack_chunks(chunks, capacity=8)


def test_packing_preserves_columns_that_collide_with_internal_names(spark):
    schema = (
        "doc_id int, start int, length int, piece string, place string, rank string"
    )
    packed = packing.pack_chunks(
        literal_table(spark, [(1, 0, 3, "a", "b", "c")], schema), 8
    )
    assert rows(packed) == [(1, 0, 3, "a", "b", "c", 0, 0)]

"""Test sequence packing against a linear-search best-fit reference, and check packing invariants."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs
from trackframe.llm import byte_bpe, packing, queries
from trackframe.llm.vocabularies import vocabulary_path


def expected_pieces(rows, capacity: int = 1024) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    return pieces


def naive_best_fit(lengths, capacity: int) -> list[int]:
    """Return each item's offset within its best-fit bin."""
    bin_loads, offsets = [], []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
        offsets.append(best_load)
    return offsets


def sequence_count(rows, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=80), st.just(capacity)
        )
    )
)
def test_segment_tree_matches_naive_best_fit(case):
    assert [offset for _, offset in packing.best_fit(*case)] == naive_best_fit(*case)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        list(packing.best_fit([length], 10))


def test_sample_corpus_sequence_count_matches_best_fit_decreasing(
    spark, sample_dir, sample_rows
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(sample_rows)
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = sorted((row.length for row in rows), reverse=True)
    assert sequence_count(rows, 1024) == naive_best_fit(lengths, 1024).count(0)


def test_packs_edge_case_rows_and_boundary_length_documents(spark, no_docs):
    input_rows = [
        *EDGE_CASE_ROWS,
        *[(count, " a" * count) for count in (1022, 1023, 1024, 2047, 2048)],
    ]
    rows = queries.packing_plan(make_docs(spark, input_rows)).collect()
    assert_same_rows([row[:5] for row in rows], expected_pieces(input_rows))
    assert sequence_count(rows, 1024) and queries.packing_plan(no_docs).isEmpty()


def test_grouped_packing_has_low_overhead_and_is_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    lengths = [
        rng.choice([40, rng.randint(1, 100), rng.randint(1, 30)]) for _ in range(3000)
    ]
    input_rows = [
        (doc_id, 0, length, "mine", "old") for doc_id, length in enumerate(lengths)
    ]
    pieces = spark.createDataFrame(
        input_rows, "doc_id long, piece int, length long, rank string, offset string"
    )

    rows = packing.pack(pieces, 100, pieces_per_group=500).collect()

    assert (
        sequence_count(rows, 100)
        <= naive_best_fit(sorted(lengths, reverse=True), 100).count(0) + 6
    )
    assert {row.rank for row in rows} == {"mine"}
    assert_same_rows(
        packing.pack(pieces.repartition(5), 100, pieces_per_group=500), rows
    )


def test_assembled_sequences_contain_each_document_exactly_once(spark):
    codec = byte_bpe.load_codec(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    texts = {doc_id: " word" * doc_id for doc_id in range(12)}

    sequences = packing.assemble_sequences(
        packing.pack(
            packing.split_into_pieces(make_docs(spark, texts.items()), codec, 13, 0), 13
        )
    )

    rows = sequences.collect()
    assert len(rows) == math.ceil(sum(range(1, 13)) / 13)
    assert sorted(doc_id for row in rows for doc_id in row.doc_ids) == list(texts)
    assert all(
        codec.decode(row.ids).decode()
        == "".join(f"{texts[doc_id]}!" for doc_id in row.doc_ids)
        for row in rows
    )

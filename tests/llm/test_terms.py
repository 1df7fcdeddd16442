"""Test that term sums do not depend on how terms are split between the broadcast lookup and the join."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, words_of
from trackframe.llm import terms, texts
from trackframe.workspace import stage


@pytest.mark.parametrize("budget", [0, 4000, 1 << 20])
def test_sums_do_not_depend_on_the_broadcast_budget(odd_docs, monkeypatch, budget):
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", budget)
    monkeypatch.setattr(texts, "BATCH_BYTES", 500)
    word_spec = terms.TermSpec("word", "string", texts.split_words)
    table = stage(
        terms.count_terms(odd_docs, word_spec).withColumn("value", F.col("occurrences"))
    )

    sums = terms.sum_term_values(
        odd_docs, terms.TermValues(word_spec, table, ["value"])
    )

    counts = Counter(word for _, text in EDGE_CASE_ROWS for word in words_of(text))
    expected = [
        (doc_id, len((text or "").encode()), sum(map(counts.get, words_of(text))))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(sums, expected)


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85aé\0")))
def test_words_are_split_on_ascii_whitespace_only(values):
    assert texts.split_words(pa.array(["skipped", *values])[1:]).to_pylist() == list(
        map(words_of, values)
    )


@given(st.lists(st.integers(0, 15)))
def test_slices_cover_each_item_once_and_only_single_items_exceed_the_limit(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in texts.bounded_slices(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)

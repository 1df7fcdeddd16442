"""Test language model scores against a reference context-tree weighting implementation using exact fractions."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, words_of
from trackframe.llm import lm_scoring, queries


def iter_bit_contexts(text: str, depth: int):
    """Yield (bit prefix within the byte, preceding bytes, bit) for each bit of the text and its end marker."""
    history = [255] * depth
    for byte in [*text.encode().lower(), 255]:
        bits = f"{byte:08b}"
        yield from (
            (bits[:i], tuple(history[::-1][:depth]), int(bits[i])) for i in range(8)
        )
        history.append(byte)


def weighted_probability(events: list[tuple[tuple, int]]) -> Fraction:
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


def unigram_scores(rows) -> list[tuple]:
    tokenized = [
        [*words_of((text or "").encode().lower().decode()), None] for _, text in rows
    ]
    counts = Counter()
    for (doc_id, _), doc in zip(rows, tokenized):
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2:
            counts.update(doc)
    total = counts.total()
    scores = [
        math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in doc
        )
        for doc in tokenized
    ]
    known_counts = [sum(token in counts for token in doc) for doc in tokenized]
    return [
        (row[0], len(doc), n_known, total, score)
        for row, doc, n_known, score in zip(rows, tokenized, known_counts, scores)
    ]


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_context_tree_weighting(spark, monkeypatch, depth):
    monkeypatch.setattr("trackframe.llm.context_tree.GRAMS_PER_GROUP", 20)
    train_texts = [
        "the cat sat on the mat",
        "The Cat ate the rat",
        "",
        "abababababab é",
    ]
    texts = [*train_texts, "the rat sat", "zq\0É"]
    events = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in iter_bit_contexts(text, depth):
            events[prefix].append((context, bit))

    def score(text: str) -> float:
        return sum(
            math.log10(
                weighted_probability([*events[prefix], (context, bit)])
                / weighted_probability(events[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )

    scores = lm_scoring.score_texts(
        make_docs(spark, enumerate(texts)), F.col("doc_id") < len(train_texts), depth
    )
    assert_same_rows(
        scores.select("doc_id", "score"), list(enumerate(map(score, texts)))
    )


def test_scores_edge_case_rows(odd_docs):
    rows = collect_rows(
        lm_scoring.score_texts(odd_docs, ~lm_scoring.held_out(7, 2), depth=2)
    )
    assert_same_rows([row[:5] for row in rows], unigram_scores(EDGE_CASE_ROWS))
    assert all(-math.inf < row[5] < 0 for row in rows)


def test_model_generalizes_to_held_out_sample_documents(spark, sample_dir, sample_rows):
    rows = queries.language_model_scores(spark, sample_dir).collect()

    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in rows], unigram_scores(sample_rows)
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    train_bpb, held_out_bpb = (
        mean(row.bits_per_byte for row in rows if row.held_out == split)
        for split in (False, True)
    )
    assert train_bpb < held_out_bpb < 1.15 * train_bpb < 3.5


def test_empty_training_set_scores_eight_bits_per_byte(spark, no_docs):
    scores = lm_scoring.score_texts(
        make_docs(spark, [(1, "some text"), (2, None)]), F.lit(None), depth=1
    )
    assert_same_rows(
        scores.select("n_known", "train_tokens", "base_score", "bits_per_byte"),
        [(0, 0, 0.0, 8.0)] * 2,
    )
    assert lm_scoring.score_texts(no_docs, F.lit(True), depth=1).isEmpty()

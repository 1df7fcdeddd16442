"""Test token counts against encoding each full text directly with the tokenizer library."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from trackframe.llm import queries, vocabularies
from trackframe.llm.token_counts import count_tokens
from trackframe.llm.vocabularies import vocabulary_path


def counted(rows, vocabulary_name: str) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if vocabulary_name.endswith(".json"):
        encoded = Tokenizer.from_file(vocabulary_path(vocabulary_name)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(
            model_file=vocabulary_path(vocabulary_name)
        ).encode(texts)
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_edge_case_counts_match_tokenizer(odd_docs, name):
    assert_same_rows(
        count_tokens(odd_docs, vocabulary_path(name)), counted(EDGE_CASE_ROWS, name)
    )


def test_sample_corpus_counts_match_tokenizer(spark, sample_dir, sample_rows):
    expected = [
        (*row, row[-1] > 4096) for row in counted(sample_rows, "piece_bpe_32k.model")
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)


def test_handles_empty_input(no_docs):
    counts = count_tokens(no_docs, vocabulary_path("piece_bpe_32k.model"))
    assert counts.isEmpty() and counts.columns == ["doc_id", "n_bytes", "n_tokens"]


def test_rejects_normalising_and_oversized_tokenizers(no_docs, monkeypatch):
    with pytest.raises(ValueError, match="normalise"):
        count_tokens(no_docs, vocabulary_path("word_bpe_49k.json"))
    monkeypatch.setattr(vocabularies, "MAX_VOCABULARY_BYTES", 1000)
    with pytest.raises(ValueError, match="too many"):
        count_tokens(no_docs, vocabulary_path("piece_bpe_32k.model"))

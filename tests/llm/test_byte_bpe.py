"""Test BPE encoding against tiktoken and tokenizers on unchunked text, and check that round trips are lossless."""

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS
from trackframe.llm import byte_bpe, queries
from trackframe.llm.vocabularies import vocabulary_path

GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*" \n\t\u00a0\x1c\x85'st1.é日", "  ", "\n\n", "the", "<|endoftext|>"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library():
    lines = Path(vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=GPT2_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return byte_bpe.load_codec(spark, vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def both_readers(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    return byte_bpe.load_codec(spark, path), Tokenizer.from_file(path)


def test_edge_case_rows_match_tiktoken_and_round_trip(
    odd_docs, no_docs, codec, library
):
    expected = [
        (doc_id, packed(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(byte_bpe.round_trip(odd_docs, codec), expected)

    ids = byte_bpe.encode("text", codec)
    assert_same_rows(
        odd_docs.select("doc_id", ids, byte_bpe.decode(ids, codec)), expected
    )
    assert byte_bpe.round_trip(no_docs, codec).isEmpty()


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, sample_rows, library):
    encoded = [
        (doc_id, library.encode_ordinary(text), text.encode())
        for doc_id, text in sample_rows
    ]
    expected = [
        (doc_id, len(ids), sha256(packed(ids)).hexdigest(), sha256(raw).hexdigest())
        for doc_id, ids, raw in encoded
    ]
    assert_same_rows(queries.encoding_digests(spark, sample_dir), expected)


@settings(max_examples=500, deadline=None)
@given(text=TRICKY_TEXT, size=st.integers(1, 5))
def test_chunking_at_safe_boundaries_preserves_token_ids(codec, library, text, size):
    chunks = map(codec.encode, byte_bpe.safe_chunks(text, size))
    assert b"".join(chunks) == packed(library.encode_ordinary(text))


@pytest.mark.parametrize("unit", [" ", "\n", "a", "日", "7", "-"])
def test_round_trips_over_a_million_repeated_characters(codec, unit):
    text = f"before {unit * 1_100_000}after"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, codec):
    ids_df = spark.createDataFrame([(codec.encode("🎵")[:4],), (None,)], "ids binary")
    (partial_bytes,), (decoded_null,) = collect_rows(
        ids_df.select(byte_bpe.decode("ids", codec))
    )
    assert (
        0 < len(partial_bytes) < 4
        and "🎵".encode().startswith(partial_bytes)
        and decoded_null == b""
    )


@settings(max_examples=500, deadline=None)
@given(text=TRICKY_TEXT | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:-1]))
def test_json_vocabulary_matches_tokenizers(both_readers, text):
    json_codec, reference_tokenizer = both_readers
    assert json_codec.encode(text) == packed(
        reference_tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert json_codec.decode(json_codec.encode(text)) == text.encode()

"""Count tokens per document without materialising its token ids.

Texts are split into pre-tokens at boundaries that no token can span. Each distinct pre-token in the
corpus is tokenized once, and a document's count is the sum of its pre-tokens' counts.
"""

import json
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trackframe.llm.terms import TermSpec, TermValues, count_terms, sum_term_values
from trackframe.llm.texts import as_lists, batch_udf, strings_from_buffers, utf8_bytes
from trackframe.llm.vocabularies import validate_byte_level_tokenizer, read_vocabulary
from trackframe.workspace import stage

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Byte range of the non-leading bytes in a multi-byte UTF-8 character.
UTF8_CONTINUATION_BYTES = slice(0x80, 0xC0)
# Extra spaces, a capital, a ligature and a combining accent: any normaliser changes at least one of them.
NORMALISER_PROBE = " A  ﬁe\u0301\t "
MAX_WHITESPACE_CODEPOINT = 0x3000


class _TokenCounter(NamedTuple):
    tokenizer: Any
    split: Callable[[pa.Array], pa.LargeListArray]
    count: Callable[[Any, list[str]], list[int]]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without BOS/EOS tokens, padding or truncation.

    ``tokenizer_path`` points to a SentencePiece ``.model`` with byte fallback and no normalisation, or a byte-level
    ``tokenizers`` ``.json``. Other tokenizers raise ``ValueError``, since splitting could change their counts.
    A null or empty text has no tokens. Duplicate rows and null ids are preserved; other columns are dropped.
    """
    build_counter = (
        _build_byte_level_counter
        if tokenizer_path.endswith(".json")
        else _build_sentencepiece_counter
    )
    tokenizer, split, count = build_counter(read_vocabulary(tokenizer_path))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    token_count_udf = batch_udf(
        lambda texts: pa.array(
            count(tokenizer_bc.value, texts.to_pylist()), pa.int32()
        ),
        "int",
    )

    pre_token_spec = TermSpec("pre_token", "string", split)
    token_counts = stage(
        count_terms(docs, pre_token_spec).withColumn(
            "n_tokens", token_count_udf("pre_token")
        )
    )
    return sum_term_values(docs, TermValues(pre_token_spec, token_counts, ["n_tokens"]))


def _split_texts(can_cut: np.ndarray, texts: pa.Array) -> pa.LargeListArray:
    """Split each text between adjacent bytes ``a`` and ``b`` wherever ``can_cut[a, b]`` is true."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_cut[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_lists(
        strings_from_buffers(data, boundaries),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def _build_sentencepiece_counter(model: bytes) -> _TokenCounter:
    """Build a token counter for a SentencePiece model.

    SentencePiece has no pre-tokenizer, but it is safe to split between two bytes that are not adjacent in any piece.
    """
    processor = SentencePieceProcessor(model_proto=model)
    piece_ids = range(len(processor))
    dummy_prefix = processor.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
    preserves_text = (
        processor.normalize(NORMALISER_PROBE).replace(SPACE_MARK, " ")
        == dummy_prefix + NORMALISER_PROBE
    )
    if not preserves_text or not any(map(processor.is_byte, piece_ids)):
        raise ValueError(
            "Only SentencePiece models with byte fallback and without normalisation can be counted"
        )

    can_cut = np.ones((256, 256), bool)
    can_cut[:, UTF8_CONTINUATION_BYTES] = False
    for piece_id in piece_ids:
        if not (
            processor.is_byte(piece_id)
            or processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
        ):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            can_cut[list(piece[:-1]), list(piece[1:])] = False
    # A sentinel that never merges with the next character absorbs the leading space the model adds to every input.
    sentinel = next(
        chr(byte)
        for byte in range(128)
        if can_cut[byte].sum() == can_cut.any(axis=0).sum()
    )
    num_sentinel_tokens = len(processor.encode(sentinel))

    def split(texts: pa.Array) -> pa.LargeListArray:
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, dummy_prefix
        )
        return _split_texts(can_cut, pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def count(processor: SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
        encoded = processor.encode(
            [sentinel + pre_token for pre_token in pre_tokens], num_threads=1
        )
        return [len(pieces) - num_sentinel_tokens for pieces in encoded]

    return _TokenCounter(processor, split, count)


def _build_byte_level_counter(definition: bytes) -> _TokenCounter:
    """Build a token counter for a byte-level tokenizer, whose pre-tokenizer always splits where whitespace begins."""
    validate_byte_level_tokenizer(json.loads(definition))
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    can_cut = np.zeros((256, 256), bool)
    can_cut[:, list(b" \n")] = True
    can_cut[
        [
            chr(code).encode()[-1]
            for code in range(MAX_WHITESPACE_CODEPOINT + 1)
            if chr(code).isspace()
        ]
    ] = False

    def count(tokenizer: Tokenizer, pre_tokens: list[str]) -> list[int]:
        return [
            len(tokenizer.encode(pre_token, add_special_tokens=False))
            for pre_token in pre_tokens
        ]

    return _TokenCounter(tokenizer, partial(_split_texts, can_cut), count)

"""Byte-level BPE encoding and decoding with tiktoken and a local vocabulary file.

Token ids are packed into one binary value per text as little-endian uint32, the format trainers read with
``numpy.frombuffer(ids, ID_TYPE)``. Decoding returns raw bytes, since a token sequence can end mid-character.
"""

import base64
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.functions.columns import ColumnOrName, column
from trackframe.llm.texts import batch_udf, document_id, text_or_empty
from trackframe.llm.vocabularies import validate_byte_level_tokenizer, read_vocabulary

ID_TYPE = np.dtype("<u4")
# Standard pre-tokenization pattern for byte-level BPE. "\s++$" doesn't change the matches; it consumes a
# chunk's trailing whitespace without backtracking, which would overflow tiktoken's stack on very long runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The last whitespace character before non-whitespace always starts a new match of the split pattern.
SAFE_BOUNDARY = regex.compile(r"\p{White_Space}\P{White_Space}")
CHUNK_CHARS = 16_384


class Codec(NamedTuple):
    """A broadcast tiktoken encoding and the ids of the special tokens to recognize in input text."""

    encoding: Broadcast
    special_ids: dict[str, int]

    def encode(self, text: str) -> bytes:
        encoding = self.encoding.value
        packed = []
        for index, part in enumerate(self._split_at_specials(text)):
            id_chunks = (
                [[self.special_ids[part]]]
                if index % 2
                else map(encoding.encode_ordinary, safe_chunks(part))
            )
            packed.extend(np.array(ids, ID_TYPE).tobytes() for ids in id_chunks)
        return b"".join(packed)

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, ID_TYPE)
        id_chunks = (
            ids[start : start + CHUNK_CHARS].tolist()
            for start in range(0, len(ids), CHUNK_CHARS)
        )
        return b"".join(map(self.encoding.value.decode_bytes, id_chunks))

    def _split_at_specials(self, text: str) -> list[str]:
        """Split text into alternating ordinary segments and special tokens."""
        special_tokens = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        return (
            regex.split(f"({'|'.join(map(regex.escape, special_tokens))})", text)
            if special_tokens
            else [text]
        )


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``size`` characters, without changing its tokenization."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def load_codec(spark: SparkSession, vocab_path: str) -> Codec:
    """Load a codec from a ``.tiktoken`` rank file or a byte-level BPE in the ``tokenizers`` JSON format.

    Rank files have no special tokens. A ``.json`` file produces the same ids as ``tokenizers``, including for
    special tokens within the text, but encodes several times faster.
    """
    content = read_vocabulary(vocab_path)
    if vocab_path.endswith(".json"):
        ranks, special_ids = _parse_tokenizer_definition(json.loads(content))
    else:
        lines = map(bytes.split, filter(None, content.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_ids = {}
    encoding = tiktoken.Encoding(
        "local",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )
    return Codec(spark.sparkContext.broadcast(encoding), special_ids)


def _parse_tokenizer_definition(
    definition: dict,
) -> tuple[dict[bytes, int], dict[str, int]]:
    validate_byte_level_tokenizer(definition)
    vocab = definition["model"]["vocab"]
    merges = definition["model"].get("merges", [])
    merged_ids = [vocab["".join(merge).replace(" ", "")] for merge in merges]
    if not merges or merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "Only BPE vocabularies whose ids follow the order of their merges can be used as ranks"
        )

    # This format stores visible Latin-1 bytes as themselves and maps all other bytes to code points from U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    byte_map = dict(enumerate(sorted(set(range(256)) - set(visible_bytes)), 256))
    special_ids = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        token.translate(byte_map).encode("latin-1"): rank
        for token, rank in vocab.items()
        if token not in special_ids
    }
    return ranks, special_ids


def encode(text: ColumnOrName, codec: Codec) -> Column:
    """Encode text as packed token ids. Null or empty text produces an empty binary value."""
    return _binary_udf(codec.encode)(text_or_empty(text))


def decode(ids: ColumnOrName, codec: Codec) -> Column:
    """Decode packed token ids to bytes, treating null as empty. An out-of-vocabulary id fails the job."""
    return _binary_udf(codec.decode)(F.coalesce(column(ids), F.lit(b"")))


def id_count(ids: ColumnOrName) -> Column:
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode each document in one UDF pass, returning ``doc_id``, packed ``ids`` and ``decoded`` bytes.

    Both outputs are empty for null or empty text. Duplicate rows and rows with a null ``doc_id`` are preserved;
    other columns are dropped.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = [codec.encode(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(ids), pa.array(map(codec.decode, ids))], ["ids", "decoded"]
        )

    result = batch_udf(encode_and_decode, "ids binary, decoded binary")(text_or_empty())
    return docs.select(document_id(), result.alias("coded")).select("doc_id", "coded.*")


def _binary_udf(convert: Callable[..., bytes]) -> Callable[[Column], Column]:
    return batch_udf(
        lambda values: pa.array(map(convert, values.to_pylist()), pa.binary()), "binary"
    )

"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    bits carried class_id copies digest doc failure_bits frequency grade gram group id_key ids kept keys length lines
    n_tokens n_words node offset piece point rank redacted row row_index score shard size slot spans term toxic
    trained whole word words
""".split()

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(2, 9)))
    for _ in range(600)
]


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words \n\n",
    "Two words",
    "a a a a a a",
    "l1 x\nl1 x\n \nl1 x\r\n\nl2\nl2",
    "ÉCOLE École école ǅ İ 日本語のテキスト 🎵👩\u200d👩\u200d👧 cafe\u0301 ﬁn",
    "no\u00a0break\u2003em \x85 \x1c nul\0byte \uffff ▁mark▁▁ed ▁",
    "it's we'll 'tis 12,345.6 <s> </s> <unk> x  \n\n<|endoftext|> <|endoftext|>y #*$%&|<>",
    " " * 3000 + "x" * 5000 + "\n" * 2000,
    random_text("twice", 30) + " middle " + random_text("twice", 30),
    random_text("plain", 80),
    random_text("plain", 80),
    replace_random_words(random_text("plain", 80), 1, 1),
    "\n".join(random_text(line, 100) for line in range(400)),
]
# The texts above, followed by a duplicate row, a duplicate id with different text, and rows with null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, random_text("repeated", 40))] * 2,
    (100, random_text("same id", 40)),
    (None, random_text("nameless", 40)),
    (None, random_text("plain", 80)),
    (None, None),
]


def document_table(rows) -> pa.Table:
    """Build a documents table from (id, text) pairs. The generated columns also contain nulls."""
    full_rows = [
        (
            doc_id,
            text,
            [None, "en", "fr"][i % 3],
            [None, "web"][i % 2],
            text and len(text) or None,
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def make_docs(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from :func:`document_table`, adding a column for each of ``CLASHING_NAMES``."""
    docs = spark.createDataFrame(document_table(rows)).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )

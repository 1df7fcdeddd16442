"""End-to-end CLI tests, from raw documents to shards and sequences. The toxic word and the credential are fake."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.llm.corpus import document_table, replace_random_words, random_text
from trackframe.llm import byte_bpe
from trackframe.llm.cli import main
from trackframe.llm.vocabularies import vocabulary_path

CLEAN_ROWS = [(doc_id, random_text(doc_id, 120)) for doc_id in range(200)]
TOXIC_ROWS = [
    (doc_id, f"{random_text(doc_id, 60)} snagwump {random_text(-doc_id, 60)}")
    for doc_id in range(200, 230)
]
SECRET_TEXT_TEMPLATE = random_text("leak", 100) + " password={} end"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_commands_chain_end_to_end(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        (300, "too short"),
        (301, replace_random_words(CLEAN_ROWS[1][1], 1, 1)),
        (302, SECRET_TEXT_TEMPLATE.format("madeUp123")),
    ]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    labels = {"doc_id": range(220), "toxic": [doc_id // 200 for doc_id in range(220)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")

    for command, source, output, *options in [
        ("report", "", "counts", "--name", "document_token_counts"),
        ("train-toxicity", "", "model.json"),
        ("keep-quality", "documents.parquet", "good"),
        ("drop-toxic", "good", "civil", "--model", tmp_path / "model.json"),
        ("drop-duplicates", "civil", "distinct"),
        ("redact", "distinct", "safe"),
        ("shard", "safe", "shards", "--shards", 2),
        ("pack", "shards", "sequences", "--vocabulary", vocabulary, "--end-id", 0),
    ]:
        assert run(command, tmp_path / source, tmp_path / output, *options) == 0

    codec = byte_bpe.load_codec(spark, vocabulary)
    decoded_rows = []
    for sequence in pq.read_table(tmp_path / "sequences").to_pylist():
        decoded_rows += zip(
            sequence["doc_ids"], codec.decode(sequence["ids"]).decode().split("!")
        )
    assert_same_rows(
        decoded_rows, [*CLEAN_ROWS, (302, SECRET_TEXT_TEMPLATE.format("[SECRET]"))]
    )
    assert pq.read_table(tmp_path / "counts").num_rows == len(rows)


def test_rejects_missing_source_and_existing_output(spark, tmp_path, capsys):
    assert run("redact", tmp_path / "nowhere", tmp_path / "new") == 1
    assert "nowhere" in capsys.readouterr().err
    assert run("redact", tmp_path, tmp_path) == 1
    assert "exists already" in capsys.readouterr().err

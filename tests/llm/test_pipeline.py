"""End-to-end tests for the corpus pipeline stages. The toxic word and the credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document_table,
    replace_random_words,
    random_text,
)
from tests.llm.test_packing import expected_pieces, sequence_count

CLEAN_ROWS = [(doc_id, random_text(doc_id, 120)) for doc_id in range(200, 400)]
TOXIC_ROWS = [
    (doc_id, f"{random_text(doc_id, 60)} snagwump {random_text(-doc_id, 60)}")
    for doc_id in range(400, 430)
]
SECRET_TEXT_TEMPLATE = random_text("leak", 100) + " password={} end"


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    low_quality = [
        (500, None),
        (501, "too short"),
        (502, random_text("loud", 100).upper()),
    ]
    duplicates = [
        (600, CLEAN_ROWS[0][1]),
        (601, replace_random_words(CLEAN_ROWS[1][1], 1, 1)),
        CLEAN_ROWS[2],
        (None, CLEAN_ROWS[3][1]),
    ]
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        *low_quality,
        *duplicates,
        (700, SECRET_TEXT_TEMPLATE.format("madeUp123")),
    ]
    pq.write_table(document_table(rows), folder / "documents.parquet")
    labelled_ids = range(250, 420)
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "toxic": [i // 400 for i in labelled_ids]}),
        folder / "labels.parquet",
    )
    return str(folder)


def test_packs_only_filtered_deduplicated_and_redacted_texts(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        expected_pieces([*CLEAN_ROWS, (700, SECRET_TEXT_TEMPLATE.format("[SECRET]"))]),
    )
    assert sequence_count(rows, 1024) < len(rows)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_docs, no_docs, name, apply
):
    result = apply(spark, odd_docs, corpus_dir)
    empty_result = apply(spark, no_docs, corpus_dir)

    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    if name == corpus_pipeline.STAGES[-1][0]:
        assert result.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == odd_docs.dtypes and set() < set(
            result.collect()
        ) <= set(odd_docs.collect())

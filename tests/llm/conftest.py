import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, read_rows
from trackframe.workspace import stage


@pytest.fixture(scope="session")
def odd_docs(spark):
    return stage(make_docs(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    return read_rows(sample_dir, "documents", "doc_id", "text")

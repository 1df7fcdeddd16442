"""Test top-k vector search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from trackframe.llm import queries, statements
from trackframe.llm.vector_search import quantise, search

SCHEMA = "vec_id long, vector array<long>"


def best(rows, query_rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        ]
    return results


def test_sample_embeddings_search_matches_sql_reference(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(sample_dir, statements.NEAREST_VECTORS),
    )


@pytest.mark.parametrize(
    ("slices", "largest"), [(1, 3), (2, 3), (5, 1000), (9, 1 << 29)]
)
def test_handles_ties_duplicates_and_large_scores_across_blocks_and_batches(
    spark, settings, slices, largest
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    rng = random.Random(slices)
    rows = [
        (
            vec_id,
            [rng.randint(-largest, largest) if vec_id % 3 else 2 for _ in range(7)],
        )
        for vec_id in range(900)
    ]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, SCHEMA)

    results = search(
        vectors, vectors.filter("vec_id % 20 = 0"), 5, slices, block_bytes=8 * 12 * 25
    )

    assert_same_rows(results, best(rows, [row for row in rows if row[0] % 20 == 0], 5))


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [-3, -4, 9]),
        (1, [-3, -4, 9]),
        (2, []),
        (3, [0, 0]),
        (4, [5]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [1, None]), (7, [1 << 62, 1])]
    vectors = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    vectors = vectors.withColumns(
        dict.fromkeys(["score", "rank", "query_id", "row_index"], F.lit("mine"))
    )

    assert_same_rows(
        search(vectors, vectors, 10), best(valid_rows, dict(valid_rows).items(), 10)
    )
    assert (
        search(vectors.limit(0), vectors, 10).isEmpty()
        and search(vectors, vectors.limit(0), 10).isEmpty()
    )


def test_quantise_floors_components_and_drops_non_finite_vectors(spark):
    values = [
        (0, [0.5, -0.0001, 0.0009]),
        (1, None),
        (2, [None]),
        (3, [math.nan]),
        (4, [1.0, -math.inf]),
    ]
    embeddings = spark.createDataFrame(values, "vec_id long, embedding array<float>")
    assert_same_rows(quantise(embeddings, 1024), [(0, [512, -1, 0])])

"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into m slices. A score is the sum of m partial scores, so each query has m score
lists (Cao and Wang, "Efficient top-k query calculation in distributed networks", 2004):

1. The top entries of each list are gathered. The k-th highest full score among them is a safe cutoff.
2. The cutoff is broadcast. A row can reach it only if some partial score is at least cutoff / m, so only
   those entries are collected. A row's missing entries are below that, which gives an upper bound on its score.
3. The rows whose upper bound reaches the cutoff are scored exactly.

All slices of a row are in the same task, so phases 2 and 3 share a scan and the vectors are never shuffled.
Queries are broadcast in fixed-size blocks, and each task returns at most k rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import is_finite
from trackframe.llm.texts import positions_in_runs
from trackframe.operators.numbering import with_row_index
from trackframe.operators.ranking import first_per_key, top_k
from trackframe.workspace import stage_all, stage_with_count

NUM_SLICES = 2
QUERY_BLOCK_BYTES = 16 << 20
MAX_CELLS_PER_BATCH = 1 << 20
# No inner product, partial sum or bound overflows 64 bits while squared norms stay below this.
MAX_SCORE = 1 << 61
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding`` with only finite components."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.forall("embedding", is_finite)).select(
        "vec_id", vector.alias("vector")
    )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    slices: int = NUM_SLICES,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` rows of ``vectors`` for each query, or all if there are fewer, as ``RESULT_SCHEMA``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are dropped. Rows with the
    query's own id are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    Rows are skipped if their id, their vector or any component is null, or if their squared norm is at
    least 2 ** 61. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the smallest vector.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    spark, vectors = vectors.sparkSession, _filter_valid_vectors(vectors)
    distinct_queries = first_per_key(
        _filter_valid_vectors(queries), ["vec_id"], ["vector"]
    )
    queries, num_queries = stage_with_count(
        with_row_index(distinct_queries, ["vec_id"])
    )
    if not num_queries:
        return spark.createDataFrame([], RESULT_SCHEMA)

    (width,) = queries.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    block_size = max(block_bytes // (8 * (width + k)), 1)

    def iter_block_results() -> Iterator[DataFrame]:
        for start in range(0, num_queries, block_size):
            in_block = F.col("row_index").between(start, start + block_size - 1)
            block = queries.filter(in_block).toArrow().sort_by("vec_id")
            query_ids = block["vec_id"].to_numpy()
            queries_bc = spark.sparkContext.broadcast(
                (query_ids, _to_matrix(block["vector"].combine_chunks(), width))
            )
            cutoffs_bc = spark.sparkContext.broadcast(
                _compute_score_cutoffs(
                    _scan(vectors, queries_bc, k, slices), query_ids, k
                )
            )
            yield _scan(vectors, queries_bc, k, slices, cutoffs_bc)
            queries_bc.destroy()
            cutoffs_bc.destroy()

    return stage_all(spark, iter_block_results())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(F.isnotnull("vec_id") & (squared_norm < MAX_SCORE))


def _get_top_candidates(partial_scores: list[np.ndarray], k: int) -> np.ndarray:
    """Phase 1: return a mask of the top k + 1 entries of each score list. The extra one allows for a self-match."""
    is_candidate = np.zeros(partial_scores[0].shape, bool)
    top_n = min(k + 1, is_candidate.shape[1])
    for scores in partial_scores:
        np.put_along_axis(
            is_candidate, np.argpartition(scores, -top_n)[:, -top_n:], True, axis=1
        )
    return is_candidate


def _compute_score_cutoffs(
    top_candidates: DataFrame, query_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th highest score so far. Queries with fewer than k candidates are not pruned."""
    kth_scores = (
        top_candidates.filter(F.col("rank") == k).select("query_id", "score").toArrow()
    )
    cutoffs = np.full(len(query_ids), -MAX_SCORE)
    cutoffs[np.searchsorted(query_ids, kth_scores["query_id"].to_numpy())] = kth_scores[
        "score"
    ].to_numpy()
    return cutoffs


def _prune_by_upper_bound(
    partial_scores: list[np.ndarray], cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 2: return a mask of the rows whose upper bound reaches the cutoff.

    Partial scores at or above the uniform threshold are used as is; the rest are bounded by threshold - 1.
    """
    thresholds = -(-cutoffs[:, None] // len(partial_scores))
    return (
        sum(np.maximum(scores, thresholds - 1) for scores in partial_scores)
        >= cutoffs[:, None]
    )


def _scan(
    vectors: DataFrame,
    queries_bc: Broadcast,
    k: int,
    slices: int,
    cutoffs_bc: Broadcast | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates by exact score.

    Candidates are the top entries of each score list or, given ``cutoffs_bc``, all rows that reach the cutoff.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = queries_bc.value
        cutoffs = cutoffs_bc.value if cutoffs_bc else np.full(len(queries), -MAX_SCORE)
        top_entries = np.empty((0, 3), np.int64)
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            matrix = _to_matrix(batch["vector"], queries.shape[1])
            results = [top_entries]
            for chunk in _iter_batch_slices(len(queries), len(matrix)):
                partial_scores = _compute_partial_scores(queries[chunk], matrix, slices)
                mask = (
                    _prune_by_upper_bound(partial_scores, cutoffs[chunk])
                    if cutoffs_bc
                    else _get_top_candidates(partial_scores, k)
                )
                query_idx, vector_idx = np.nonzero(
                    mask & (query_ids[chunk, None] != vec_ids)
                )
                scores = _compute_exact_scores(
                    queries[chunk], query_idx, matrix, vector_idx
                )
                entries = np.column_stack(
                    [query_ids[chunk][query_idx], vec_ids[vector_idx], scores]
                )
                results.append(
                    _top_k_per_query(entries[scores >= cutoffs[chunk][query_idx]], k)
                )
            top_entries = _top_k_per_query(np.concatenate(results), k)
        yield pa.record_batch(
            list(top_entries.T.copy()), ["query_id", "vec_id", "score"]
        )

    partition_top_k = vectors.mapInArrow(
        scan_partition, "query_id long, vec_id long, score long"
    )
    return top_k(partition_top_k, [F.desc("score"), "vec_id"], k, by=["query_id"])


def _iter_batch_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(MAX_CELLS_PER_BATCH // max(cells_per_row, 1), 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded or truncated to ``width``.

    Truncation is safe because the extra components would only be multiplied by a query's zero padding.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()[
        positions_in_runs(sizes) < width
    ]
    return matrix


def _compute_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, slices: int
) -> list[np.ndarray]:
    # Floating-point products are much faster, and exact while every sum stays below 2 ** 53.
    if (
        int(np.abs(queries).max())
        * int(np.abs(vectors).max(initial=0))
        * queries.shape[1]
        < 1 << 53
    ):
        queries = queries.astype(float)
        vectors = vectors.astype(float)
    slice_pairs = zip(
        np.array_split(queries, slices, axis=1), np.array_split(vectors, slices, axis=1)
    )
    return [
        (query_slice @ vector_slice.T).astype(np.int64)
        for query_slice, vector_slice in slice_pairs
    ]


def _compute_exact_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Phase 3: compute the full inner product of each (query, vector) pair."""
    scores = np.empty(len(query_idx), np.int64)
    for chunk in _iter_batch_slices(len(query_idx), queries.shape[1]):
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_idx[chunk]], vectors[vector_idx[chunk]]
        )
    return scores


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` entries per query from rows of (query id, candidate id, score)."""
    query_ids, vec_ids, scores = entries.T
    _, counts = np.unique(query_ids, return_counts=True)
    return entries[
        np.lexsort([vec_ids, -scores, query_ids])[positions_in_runs(counts) < k]
    ]

"""Test shard completeness, size balance and data locality."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, random_text
from trackframe.llm import queries
from trackframe.llm.sharding import shard_documents, write_shards


def check_placement(assignments, rows, num_shards: int) -> list[int]:
    """Assert that every row is assigned a unique slot and return each shard's size in bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded],
    )
    rows_by_shard = [
        [row for row in assignments if row.shard == shard]
        for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, sample_rows
):
    assignments = queries.document_shards(spark, sample_dir).collect()

    sizes = check_placement(assignments, sample_rows, 40)
    max_doc_size = max(row.size for row in assignments)
    assert all(size and abs(size - sum(sizes) / 40) <= max_doc_size for size in sizes)
    shards_by_text = defaultdict(list)
    for row in assignments:
        shards_by_text[row.text_crc32, row.size].append(row.shard)
    assert all(
        len(set(shards)) == 1
        for (_, size), shards in shards_by_text.items()
        if size * len(shards) <= max_doc_size
    )


def test_skewed_duplicates_are_balanced_regardless_of_input_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (i, random_text(i, rng.randint(5, 60)) if i % 3 else random_text("copy", 40))
        for i in range(6000)
    ]
    docs = make_docs(spark, rows)

    assignments = shard_documents(docs, ["source", "n_chars"], 7).collect()

    sizes = check_placement(assignments, rows, 7)
    assert max(sizes) < 1.01 * min(sizes)
    assert_same_rows(
        shard_documents(docs.repartition(5), ["source", "n_chars"], 7), assignments
    )


def test_grid_splits_into_squares_at_weighted_medians_until_target_size(spark):
    grid = spark.range(256).selectExpr(
        "id doc_id", "lpad(id, 4, '0') text", "id % 16 x", "id DIV 16 * 9.5 y"
    )

    assignments = shard_documents(grid, ["x", "y"], target_bytes=16 * 20).collect()

    squares = {
        (row.shard, row.doc_id % 16 // 4, row.doc_id // 64) for row in assignments
    }
    assert len(squares) == len({row.shard for row in assignments}) == 16


def test_handles_edge_cases_and_all_null_or_nan_dimensions(odd_docs):
    docs = odd_docs.withColumns(
        {"a.b": F.lit(None).cast("int"), "nan": F.lit(float("nan"))}
    )
    check_placement(
        shard_documents(docs, ["lang", "a.b", "nan", "size"], 40).collect(),
        EDGE_CASE_ROWS,
        40,
    )


def test_handles_empty_input_and_rejects_empty_dimensions(no_docs):
    assert shard_documents(no_docs, ["lang"], 40).isEmpty()
    with pytest.raises(ValueError, match="dimension"):
        shard_documents(no_docs, [], 40)


def test_writes_one_file_per_shard_in_slot_order(spark, no_docs, tmp_path):
    docs = make_docs(
        spark,
        [*EDGE_CASE_ROWS[-6:], *[(i, random_text(i % 70, 30)) for i in range(200)]],
    )
    docs = docs.withColumn("a.b", F.lit(1))

    written = write_shards(docs, str(tmp_path / "shards"), ["lang", "n_chars"], 3)

    assert_same_rows(written.drop("shard"), docs.drop("shard"))
    file_rows = []
    for shard in range(3):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        for slot, row in enumerate(pq.ParquetFile(file).read().to_pylist()):
            file_rows.append(
                (row["doc_id"], zlib.crc32((row["text"] or "").encode()), shard, slot)
            )
    assert_same_rows(
        shard_documents(docs, ["lang", "n_chars"], 3).drop("size"), file_rows
    )
    assert write_shards(no_docs, str(tmp_path / "none"), ["lang"], 3).isEmpty()

"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from trackframe.plans import estimates
from trackframe.queries import audio, records, sql
from trackframe.schemas import AUDIO_FEATURES, SCORE


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root) -> str:
    """Return each collection's path, including the largest because sketches are exact on small inputs."""
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def exact_results(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, sql.load_statement(query_name)).to_pylist()


def sorted_non_null_values(rows: list[dict], column: str) -> list:
    return sorted(row[column] for row in rows if row[column] is not None)


def rounded(value: float | None, decimals: int) -> float | None:
    return None if value is None else float(np.round(value, decimals))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    scopes = defaultdict(list, all=exact_results(data_dir, "clean_song_records"))
    for row in scopes["all"]:
        scopes[str(row["year"] or "undated")].append(row)

    actual = records.approx_distinct_by_year(spark, data_dir).collect()

    assert sorted((row.scope, row.record_count) for row in actual) == sorted(
        (s, len(r)) for s, r in scopes.items()
    )
    for row in actual:
        for estimate, column in (
            (row.approx_songs, "song_id"),
            (row.approx_artists, "artist_id"),
        ):
            assert estimate == pytest.approx(
                len(set(sorted_non_null_values(scopes[row.scope], column))),
                rel=0.05,
                abs=2,
            )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    id_exprs = ["string(id) AS song_id", "string(id % 9000) AS artist_id"]
    base_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        *id_exprs, "1999 AS year"
    )
    duplicated_df = base_df.union(base_df).repartition(5)
    assert_same_rows(
        *[
            estimates.distinct_by_year(df).drop("record_count")
            for df in (base_df, duplicated_df)
        ]
    )


def test_frequent_values_are_complete_and_counts_are_within_tolerance(spark, data_dir):
    rows = exact_results(data_dir, "clean_song_records")
    fields = ("song_id", "artist_id", "artist_name", "title")
    counts = Counter(
        (field, value)
        for field in fields
        for value in sorted_non_null_values(rows, field)
    )

    actual = {
        (f, value): count
        for f, value, count in records.approx_frequent_values(spark, data_dir).collect()
    }

    assert {key for key, count in counts.items() if count >= 0.005 * len(rows)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert counts[key] >= 0.004 * len(rows) and abs(
            estimate - counts[key]
        ) <= 0.001 * len(rows)


def test_frequent_values_at_threshold_across_partitions(spark):
    title_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out' ELSE string(id) END AS title"
    actual = estimates.frequent_values(
        spark.range(0, 400_000, numPartitions=7).selectExpr(title_expr), ["title"]
    )
    assert collect_rows(actual) == [("title", "in", pytest.approx(2000, abs=400))]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    decades = defaultdict(list)
    for song in exact_results(data_dir, "dedup_songs"):
        decades[song["year"] and song["year"] // 10 * 10].append(song)
    groups = {
        (d, name): sorted_non_null_values(songs, name)
        for d, songs in decades.items()
        for name in (*AUDIO_FEATURES, SCORE)
    }

    actual = audio.approx_audio_quantiles(spark, data_dir).collect()

    expected = [
        (*key, pct, len(values))
        for key, values in groups.items()
        if values
        for pct in (5, 25, 50, 75, 95)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        values, tolerance = groups[row.decade, row.feature], row.value_count / 1000 + 1
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row.value_count * row.percent / 100
            <= max_rank + tolerance
        )


def test_audio_overview_is_exact_except_for_medians(spark, data_dir):
    songs, (overview,) = (
        exact_results(data_dir, "dedup_songs"),
        audio.audio_overview(spark, data_dir).collect(),
    )

    for name in AUDIO_FEATURES:
        valid_values = [
            value
            for value in sorted_non_null_values(songs, name)
            if value > 0 or name == "loudness"
        ]
        assert overview[f"songs_with_{name}"] == len(valid_values)
        assert overview[f"avg_{name}"] == rounded(
            np.mean(valid_values) if valid_values else None, 1
        )
    for name in ("tempo", "duration"):
        values = sorted_non_null_values(songs, name)
        near_median = [
            v
            for rank, v in enumerate(values, 1)
            if abs(rank - len(values) / 2) <= len(values) / 10_000 + 2
        ]
        assert overview[f"median_{name}"] in [
            rounded(value, 1) for value in near_median or [None]
        ]
    modes = [mode for mode in sorted_non_null_values(songs, "mode") if mode in (0, 1)]
    assert overview.major_share == rounded(np.mean(modes) if modes else None, 3)


def test_scatter_sample_size_values_and_pairs(spark, data_dir):
    plottable = {
        song["stored"]["source_file"]: [
            song[name] for name in ("title", "artist_name", *AUDIO_FEATURES, SCORE)
        ]
        for song in exact_results(data_dir, "catalog")
        if song[SCORE] is not None
        and any(song[name] is not None for name in AUDIO_FEATURES)
    }
    expected_size = 0.35 * len(plottable)
    tolerance = 5 * math.sqrt(0.35 * 0.65 * len(plottable))

    sample = audio.audio_scatter(spark, data_dir).collect()

    assert (
        min(expected_size - tolerance, 1500)
        <= len(sample)
        <= min(expected_size + tolerance, 1500)
    )
    assert_same_rows(
        sample,
        [(path, *plottable[path]) for path in {row.source_file for row in sample}],
    )
    pairs = [
        (r.source_file, name, r[name], r[SCORE])
        for r in sample
        for name in AUDIO_FEATURES
        if r[name] is not None
    ]
    assert_same_rows(audio.scatter_pairs(spark, data_dir), pairs)

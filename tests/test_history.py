"""Tests for song version history. All deliveries are synthetic."""

from datetime import UTC, datetime

import pytest

from tests.compare import assert_same_rows, max_partition_fraction
from trackframe.operators.numbering import with_next
from trackframe.plans.history import songs_as_of, version_history
from trackframe.schemas import DELIVERY_FIELDS, to_ddl

pytestmark = pytest.mark.usefixtures("many_partitions")


def march_date(day: int) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC)


def test_with_next_crosses_partitions_but_not_keys(spark):
    df = spark.range(6000).selectExpr("if(id < 4000, NULL, id div 2) AS key", "id")

    actual = with_next(df, ["key"], ["id"], {"id": "next_id"})

    hot_key_rows = [(None, n, n + 1 if n < 3999 else None) for n in range(4000)]
    assert_same_rows(
        actual,
        hot_key_rows
        + [(n // 2, n, None if n % 2 else n + 1) for n in range(4000, 6000)],
    )
    assert max_partition_fraction(actual) < 0.25


def test_songs_as_of_returns_one_version_per_song(spark):
    deliveries = [
        (4, "a", 2),
        (1, " a", 4),
        (2, "a", 4),
        (2, "a", 4),
        (3, "", 3),
        (5, None, 6),
    ]
    rows = [
        {"delivery_id": id_, "song_id": song, "modified_at": march_date(day)}
        for id_, song, day in deliveries
    ]

    history = version_history(spark.createDataFrame(rows, to_ddl(DELIVERY_FIELDS)))

    for day, expected in {1: [], 3: [3, 4], 4: [2, 3], 9: [2, 5]}.items():
        assert (
            sorted(
                row.delivery_id
                for row in songs_as_of(history, march_date(day)).collect()
            )
            == expected
        )

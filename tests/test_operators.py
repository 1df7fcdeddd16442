"""Test the generic operators against brute-force results, with skewed keys and multiple partitions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from trackframe.operators import filters, joins, numbering, projections, ranking
from trackframe.operators.components import (
    connected_components,
    components_by_shared_key,
)
from trackframe.operators.quantiles import exact_quantile
from trackframe.operators.sampling import deterministic_sample

pytestmark = pytest.mark.usefixtures("many_partitions")


def collect_components(components_df) -> set[frozenset]:
    return set(
        map(frozenset, brute_force.components(collect_rows(components_df)).values())
    )


def test_filters_on_missing_and_exact_values(spark):
    df = spark.createDataFrame(
        [
            (1, "Units", 2.0),
            (2, None, float("nan")),
            (3, "x", None),
            (4, None, None),
            (5, "x", 0.0),
        ],
        "id int, `a.b` string, c double",
    )

    def collect_ids(filtered_df):
        return sorted(row.id for row in filtered_df.collect())

    assert (
        collect_ids(filters.filter_not_null(df, "a.b", "c"))
        == collect_ids(filters.drop_null_rows(df))
        == [1, 5]
    )
    assert collect_ids(filters.filter_any_not_null(df, "a.b", "c")) == [1, 2, 3, 5]
    assert (
        collect_ids(filters.filter_positive(df, "c"))
        == collect_ids(filters.filter_equals(df, "a.b", "Units"))
        == [1]
    )
    assert collect_ids(filters.filter_not_equal(df, "a.b", "Units")) == [2, 3, 4, 5]
    assert collect_ids(joins.anti_join(df, df.filter("id < 3"), ["a.b"])) == [
        2,
        3,
        4,
        5,
    ]


def test_select_rename_and_union_use_literal_column_names(spark):
    df = spark.createDataFrame([(0, 1, 2)], ["_c0", "Population (GB+NI)", "No. `x`"])
    selected = projections.select_columns(df, ["No. `x`", "_c0"])
    renamed = projections.rename_columns(selected, {"No. `x`": "_c0", "_c0": "other"})
    assert renamed.first().asDict() == {"_c0": 2, "other": 0}
    assert projections.drop_index_column(renamed).columns == ["other"]
    assert collect_rows(
        projections.union_by_name(renamed, renamed.drop("_c0"), renamed)
    ) == [(2, 0), (None, 0), (2, 0)]
    with pytest.raises(ValueError, match="absent"):
        projections.rename_columns(df, {"absent": "name"})


def test_collect_sample_keeps_the_smallest_distinct_values(spark):
    values = [("hot", f"t{n % 500:03}") for n in range(5000)] + [
        ("hot", ""),
        ("few", "b"),
        ("few", None),
        (None, "a"),
    ]
    sample = ranking.collect_sample(
        spark.createDataFrame(values, "key string, title string"), ["key"], "title", 3
    )
    assert_same_rows(sample, [("hot", "t000, t001, t002"), ("few", "b"), (None, "a")])


@pytest.mark.parametrize(
    ("k", "fan_in", "windows"), [(1000, 64, 1), (1001, 64, 2), (1001, 2, 4)]
)
def test_large_top_k_prunes_skewed_group_before_final_window(
    spark, capsys, monkeypatch, k, fan_in, windows
):
    monkeypatch.setattr(ranking, "SLICE_FAN_IN", fan_in)
    df = spark.range(20_000).selectExpr("if(id < 5, 'few', NULL) AS key", "id")

    ranked_df = ranking.top_k(df, [F.desc("id")], k, by=["key"])

    plan = get_physical_plan(ranked_df, capsys)
    assert plan.count("Window [") == windows
    assert ("WindowGroupLimit" in plan) == (windows == 1)
    expected = [("few", n, 5 - n) for n in range(1, 6)] + [
        (None, n, 20_000 - n) for n in range(1, k + 1)
    ]
    assert_same_rows(ranked_df, expected)


def test_row_index_is_ordered_and_contiguous_across_partitions(spark):
    rng = random.Random(1)
    values = [
        (rng.choice([None, 7, 7, rng.randrange(100)]), row_id) for row_id in range(3000)
    ]
    df = spark.createDataFrame(values, "key int, id int")

    indexed_df = numbering.with_row_index(df, [F.desc_nulls_last("key"), "id"], start=1)

    expected = sorted(values, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert collect_rows(indexed_df) == [
        (index, *row) for index, row in enumerate(expected, start=1)
    ]
    assert max_partition_fraction(indexed_df) < 0.25


def test_zip_truncates_to_shorter_table(spark):
    left = spark.range(50).toDF("left")
    right = spark.range(20).toDF("right")
    zipped_df = numbering.zip_by_position(left, right, ["left"], [F.desc("right")])
    assert_same_rows(zipped_df, [(n, n, 19 - n) for n in range(20)])


@pytest.mark.parametrize("fraction", [0.0, 0.5, 1.0])
def test_exact_quantile_returns_nearest_rank_value(spark, fraction):
    rng = random.Random(2)
    groups = {
        "spread": [rng.random() for _ in range(20_001)],
        "tied": [rng.choice([3.0, rng.uniform(0, 9)]) for _ in range(5000)],
        None: [4.0, 2.0, 1.0, 3.0],
    }
    rows = [(name, value) for name, vals in groups.items() for value in [*vals, None]]

    quantiles_df = exact_quantile(
        spark.createDataFrame(rows, "g string, v double"), "g", "v", fraction
    )

    expected = [
        (g, len(vals), sorted(vals)[max(math.ceil(len(vals) * fraction), 1) - 1])
        for g, vals in groups.items()
    ]
    assert set(collect_rows(quantiles_df)) == set(expected)


def test_three_way_skew_join_spreads_hot_key_across_partitions(spark):
    def make_skewed_df(name):
        return spark.range(100).select(
            F.expr("if(id < 40, 0, nullif(id, 99))").alias("key"),
            F.col("id").alias(name),
        )

    dfs = [make_skewed_df(name) for name in "abc"]

    joined_df = joins.skew_join(dfs, ["key"], estimate_fraction=1.0, rows_per_slice=500)

    assert_same_rows(joined_df, dfs[0].join(dfs[1], "key").join(dfs[2], "key"))
    assert max_partition_fraction(joined_df) < 0.3


def test_skew_join_detects_one_sided_skew_from_estimate(spark):
    left = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id AS a")
    right = spark.range(30_000).selectExpr("id AS key", "id AS b")

    joined_df = joins.skew_join([left, right], ["key"], rows_per_slice=500)

    assert_same_rows(joined_df, left.join(right, "key"))
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_hot_null_key_without_duplicating_rows(spark, how):
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, NULL, id) AS key", "id")
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "-id AS value")

    joined_df = joins.lookup_join(df, lookup_df, ["key"], how, rows_per_slice=500)

    expected = [
        (n, n, -n if n < 20_000 else None) if n % 2 else (None, n, 0)
        for n in range(30_000)
    ]
    assert_same_rows(
        joined_df, [row for row in expected if how == "left" or row[2] is not None]
    )
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize(("bound", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, capsys, bound, is_broadcast
):
    df = spark.range(100).selectExpr("id % 20 AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "-id")

    joined_df = joins.lookup_join_small(df, lookup_df, ["key"], max_broadcast=bound)

    assert ("BroadcastHashJoin" in get_physical_plan(joined_df, capsys)) == is_broadcast
    assert_same_rows(joined_df, df.join(lookup_df, "key"))


def test_salts_all_hot_keys_when_too_many_to_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    df = spark.range(9000).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(3).selectExpr("id AS key", "3000 n")

    joined_df = joins.lookup_join(
        df, lookup_df, ["key"], "inner", row_count="n", rows_per_slice=100
    )

    assert "BroadcastHashJoin" not in get_physical_plan(joined_df, capsys)
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    assert max_partition_fraction(joined_df) < 0.3


def test_connected_components_of_path_star_and_cycle_graphs(spark, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 2000), 40)
    edges = [(n, n + 1) for n in range(40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(500, n) for n in range(400, 600)] + [
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
    ]

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))

    assert collect_components(components_df) == collect_components(
        [(node, edge) for edge in edges for node in edge]
    )
    assert components_df.count() == len({node for edge in edges for node in edge})


def test_only_nodes_that_share_a_key_get_a_component(spark):
    node_keys = [
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("c", 2),
        ("alone", 3),
        ("alone", 3),
        ("x", 4),
        ("y", 4),
    ]
    components_df = components_by_shared_key(
        spark.createDataFrame(node_keys, "node string, key int"), "node", ["key"]
    )
    assert collect_components(components_df) == {frozenset("abc"), frozenset("xy")}


def test_deterministic_sample_ignores_row_order_and_partitioning(spark):
    df = spark.range(10_000)
    sample = collect_rows(deterministic_sample(df, "id", 0.35, seed=7, limit=10_000))
    assert abs(len(sample) - 3500) < 5 * math.sqrt(10_000 * 0.35 * 0.65)
    assert (
        collect_rows(
            deterministic_sample(df.repartition(3), "id", 0.35, seed=7, limit=100)
        )
        == sample[:100]
    )
    assert (
        collect_rows(deterministic_sample(df, "id", 0.35, seed=8, limit=100))
        != sample[:100]
    )

"""Connected components of rows that are transitively linked by shared keys.

The algorithm is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration, every node picks the lowest-ranked node in its closed neighbourhood as its
representative (``leader``), and the graph is contracted onto those representatives. The graph shrinks by a
constant factor per iteration regardless of its diameter, so the number of iterations is logarithmic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.operators.joins import lookup_join, find_duplicate_candidates
from trackframe.workspace import checkpoint, stage, stage_with_count


def components_by_shared_key(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``node_col`` and ``component`` for each node that shares a key with another node.

    Each node is linked only to the smallest node with the same key, so n nodes sharing a key produce n - 1 edges.
    """
    candidates = checkpoint(find_duplicate_candidates(df.select(node_col, *keys), keys))
    hubs = candidates.groupBy(*keys).agg(F.min(node_col).alias("hub"))
    edges = lookup_join(candidates, hubs, keys, "inner").select(node_col, "hub")
    return connected_components(edges).withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` must have two non-null columns of the same type. Edges are treated as undirected.
    """
    edges = stage(_normalise_edges(edges))
    leader_mappings: list[DataFrame] = []
    edges_remaining = True
    while edges_remaining:
        leader_mappings.append(
            stage(_choose_representatives(edges, len(leader_mappings)))
        )
        edges, edges_remaining = stage_with_count(
            _contract_edges(edges, leader_mappings[-1])
        )

    components = leader_mappings.pop().select(
        "node", F.col("leader").alias("component")
    )
    for leaders in reversed(leader_mappings):
        # A leader with no remaining edges represents a fully contracted component.
        joined_df = lookup_join(
            leaders, components.toDF("leader", "component"), ["leader"]
        )
        components = stage(
            joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    return canonical_edges.filter(F.col("low") != F.col("high")).distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's ``leader`` and ``degree``.

    Even iterations rank nodes by value, which contracts stars in one step; odd ones by hash, which contracts paths.
    """

    def build_rank_key(col_name: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), col_name) if iteration % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(col_name).alias("node"))

    min_endpoint = F.least(build_rank_key("low"), build_rank_key("high"))
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), min_endpoint.alias("best")
    )
    return candidates.groupBy("node").agg(
        F.min("best")["node"].alias("leader"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of every edge with their leaders."""
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader", "degree"),
            [endpoint],
            "inner",
            "degree",
        ).drop("degree")
    return _normalise_edges(edges.select("low_leader", "high_leader"))

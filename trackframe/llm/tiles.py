"""Task-level computation for the similarity join.

A *tile* is a bounded set of texts that one task compares pairwise, either within one set or across two.
Pairs are only materialised here, in batches. Each tile outputs one summary per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.llm.shingles import NUM_STEPS, ShingleSets, prune_candidate_pairs
from trackframe.llm.texts import as_lists, bounded_slices, positions_in_runs

PAIRS_PER_BATCH = 1 << 18
FIRST_SET, ONLY_SET, SECOND_SET = range(3)


def side(set_id: Column, other_set_id: Column) -> Column:
    """Return the side that set ``set_id`` takes in the tile that compares it with set ``other_set_id``."""
    return (
        F.when(set_id < other_set_id, FIRST_SET)
        .when(set_id > other_set_id, SECOND_SET)
        .otherwise(ONLY_SET)
        .alias("side")
    )


def screen_candidates(tiles: pa.Table, min_matches: list[int]) -> pa.Table:
    """Return each ``node`` with candidates that survive pruning, and the ``partner_blocks`` that contain them."""
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    nodes, node_idx = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    blocks, block_idx = np.unique(tiles["block"].to_numpy(), return_inverse=True)
    node_block_keys = [np.empty(0, np.int64)]
    for left, right in _surviving_pairs(tiles, tiles["tile"].to_numpy(), min_matches):
        for src, dst in ((left, right), (right, left)):
            node_block_keys.append(
                pa.array(node_idx[src] * len(blocks) + block_idx[dst])
                .unique()
                .to_numpy()
            )
    matched_idx, partner_idx = np.divmod(
        np.unique(np.concatenate(node_block_keys)), len(blocks)
    )
    matched_idx, counts = np.unique(matched_idx, return_counts=True)
    partner_blocks = as_lists(blocks[partner_idx], counts).cast(pa.list_(pa.int64()))
    return pa.table({"node": nodes[matched_idx], "partner_blocks": partner_blocks})


def verify_tile(
    tile: pa.Table, min_matches: list[int], width: int, threshold: float
) -> pa.Table:
    """Verify a tile's candidate pairs by Jaccard similarity.

    Return each linked ``node`` with its counts of linked texts and rows, and the ``root`` of its component.
    """
    tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), width)
    num_rows = len(tile)
    text_counts = tile["texts"].to_numpy()
    copies = tile["copies"].to_numpy()
    linked_texts = np.zeros(num_rows, np.int64)
    linked_rows = np.zeros(num_rows, np.int64)
    roots = np.arange(num_rows)
    for left, right in _surviving_pairs(tile, np.zeros(num_rows), min_matches):
        is_similar = shingle_sets.jaccard(left, right) >= threshold
        left, right = left[is_similar], right[is_similar]
        for src, dst in ((left, right), (right, left)):
            np.add.at(linked_texts, src, text_counts[dst])
            np.add.at(linked_rows, src, copies[dst])
        roots = _merge_components(roots, left, right)
    nodes = tile["node"]
    links = pa.table(
        {
            "node": nodes,
            "root": nodes.take(roots),
            "linked_texts": linked_texts,
            "linked_rows": linked_rows,
        }
    )
    return links.filter(linked_texts > 0)


def _surviving_pairs(
    table: pa.Table, tile_ids: np.ndarray, min_matches: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that survive pruning.

    ``table`` must be sorted by tile and side, so that each row's candidates are a contiguous range of later rows.
    """
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_STEPS)
    )
    row_idx = np.arange(len(table))
    sides = table["side"].to_numpy()
    _, starts, tile_idx, sizes = np.unique(
        tile_ids, return_index=True, return_inverse=True, return_counts=True
    )
    second_set_sizes = np.bincount(tile_idx[sides == SECOND_SET], minlength=len(sizes))[
        tile_idx
    ]
    ends = (starts + sizes)[tile_idx]
    pair_counts = np.select(
        [sides == ONLY_SET, sides == FIRST_SET],
        [ends - row_idx - 1, second_set_sizes],
        0,
    )
    for chunk in bounded_slices(pair_counts, PAIRS_PER_BATCH):
        left = np.repeat(row_idx[chunk], pair_counts[chunk])
        yield prune_candidate_pairs(
            signatures,
            left,
            ends[left] - 1 - positions_in_runs(pair_counts[chunk]),
            min_matches,
        )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of the given pairs and return the smallest row index in each row's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
    return roots

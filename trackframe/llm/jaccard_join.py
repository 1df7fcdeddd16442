"""Document self-join on the Jaccard similarity of word shingles.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search", 2012):

1. Identical texts are deduplicated into one *node*, and nodes that share a MinHash band become candidates.
   In buckets larger than one block, near duplicates with the same links to all other texts (see ``twins``)
   are also collapsed into one node.
2. A candidate pair's MinHash values are compared 16 at a time, and the pair is pruned as soon as the posterior
   probability of reaching the threshold falls below a tolerance. This step shuffles only signatures.
3. The remaining candidates are joined to their texts and verified by exact comparison.

Pairs are never materialized as rows. Large buckets are split into tiles for step 2. For step 3, each node is
assigned to one *block* of likely similar nodes, and its text is replicated once to each block where it has
a remaining candidate. Each pair is therefore verified in exactly one tile, however many bands it shares.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.shingles import hashes_per_band, min_matches_per_step, sketch
from trackframe.llm.texts import batch_udf, document_id, text_or_empty
from trackframe.llm.tiles import screen_candidates, side, verify_tile
from trackframe.llm.twins import (
    find_near_duplicates,
    collapse_near_duplicates,
    expand_duplicate_links,
)
from trackframe.operators.components import connected_components
from trackframe.operators.joins import lookup_join, get_shuffle_partitions
from trackframe.workspace import stage

BLOCK_BYTES = 2 << 20
# Signatures are much smaller than texts, so buckets are screened in slices of this many blocks.
BLOCKS_PER_SLICE = 4
SIGNATURES_PER_GROUP = 20_000


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Case and punctuation are preserved. A text shorter than ``width`` words forms a single shingle, so it is
    linked to texts with the same words; null, empty and blank texts are all linked to each other.
    There are no false positives. A pair exactly at the threshold is missed by banding with probability below
    1e-7, and is pruned with probability of about ``tolerance``. ``block_texts`` affects only task size.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-9
    seed: int = 7
    block_texts: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width > 0):
            raise ValueError(
                "threshold must be above 0 and at most 1, and width positive"
            )


def similar_documents(docs: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Return the ``doc_id``, near-duplicate cluster and link counts for each row.

    ``class_id`` is the smallest id in the row's connected component. ``n_links`` counts the other rows directly
    linked to it, of which ``n_copies`` are exact duplicates; the rest have ``n_linked_texts`` distinct texts.
    Duplicate rows count as copies of each other. Rows with a null id are included, and a cluster containing
    only such rows has a null ``class_id``. Other columns are dropped.
    """
    sketches = _sketch_rows(docs, config)
    clusters = _cluster_texts(docs, sketches, config).drop("doc_id")
    return lookup_join(
        sketches.select("doc_id", "digest"),
        clusters,
        ["digest"],
        "inner",
        row_count="copies",
    ).select(
        "doc_id",
        F.col("leader.doc_id").alias("class_id"),
        (F.col("linked_rows") + F.col("copies") - 1).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
        F.col("linked_texts").alias("n_linked_texts"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`similar_documents` cluster, preserving all columns."""
    clusters = _cluster_texts(docs, _sketch_rows(docs, config), config)
    representatives = clusters.filter(F.col("digest") == F.col("leader.digest")).select(
        "doc_id", "digest"
    )
    return _join_document_values(
        docs, F.struct("*").alias("doc"), representatives
    ).select("doc.*")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32)).alias("digest")


def _sketch_rows(docs: DataFrame, config: Similarity) -> DataFrame:
    band_length = hashes_per_band(config.threshold)
    sketch_batch = partial(
        sketch, width=config.width, band_length=band_length, seed=config.seed
    )
    sketch_udf = batch_udf(sketch_batch, "bands array<long>, signature array<long>")
    texts = docs.select(document_id(), text_or_empty())
    rows = texts.select(
        "doc_id",
        _digest(),
        F.octet_length("text").alias("bytes"),
        sketch_udf("text").alias("sketch"),
    )
    return stage(rows.withColumn("node", F.monotonically_increasing_id()))


def _cluster_texts(
    docs: DataFrame, sketches: DataFrame, config: Similarity
) -> DataFrame:
    """Return each distinct text's row count (``copies``), link counts and cluster representative (``leader``)."""
    min_exprs = [F.min(name).alias(name) for name in ("node", "doc_id", "bytes")]
    copy_count = F.count("*").alias("copies")
    nodes = stage(
        sketches.groupBy("digest").agg(
            *min_exprs, copy_count, F.first("sketch").alias("sketch")
        )
    )
    links = _find_links(docs, nodes, config)

    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    components = connected_components(links.select("node", "root"))
    linked_nodes = stage(
        _sum_link_counts(links)
        .join(components, "node")
        .join(nodes.select("node", sort_key.alias("member")), "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("member").alias("leader"), F.count("*").alias("members")
    )
    clustered_nodes = lookup_join(
        linked_nodes.drop("member"),
        representatives,
        ["component"],
        "inner",
        row_count="members",
    )
    return stage(
        nodes.select("node", "doc_id", "digest", "copies")
        .join(clustered_nodes.drop("component", "members"), "node", "left")
        .withColumn("leader", F.coalesce("leader", sort_key))
        .fillna(0, ["linked_texts", "linked_rows"])
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in ("linked_texts", "linked_rows")]
    )


def _find_links(docs: DataFrame, nodes: DataFrame, config: Similarity) -> DataFrame:
    """Return edges from a ``node`` to a ``root`` in its cluster, with partial link counts to be summed per node."""
    candidates, _ = _find_candidates(nodes, config.block_texts)
    skewed_bucket_texts = _join_document_values(
        docs, text_or_empty(), _find_skewed_bucket_nodes(candidates, config.block_texts)
    )
    near_duplicates = find_near_duplicates(
        skewed_bucket_texts, config.width, config.threshold
    )
    collapsed_nodes = stage(
        collapse_near_duplicates(
            nodes.join(candidates, "node", "left_semi"), near_duplicates
        )
    )
    verified_links = stage(_verify_candidates(docs, collapsed_nodes, config))
    return verified_links.unionByName(
        stage(expand_duplicate_links(near_duplicates, _sum_link_counts(verified_links)))
    )


def _find_skewed_bucket_nodes(candidates: DataFrame, texts_per_block: int) -> DataFrame:
    """Return nodes in buckets larger than a block (flagged ``may_merge``), plus nodes sharing any bucket with them."""
    is_skewed = F.array_max("buckets.size") > texts_per_block
    skewed_nodes = candidates.filter(is_skewed)
    other_nodes = candidates.filter(~is_skewed)
    bucket = F.explode("buckets.bucket").alias("bucket")
    neighbours = other_nodes.select("node", bucket).join(
        skewed_nodes.select(bucket).distinct(), "bucket", "left_semi"
    )
    selected_nodes = skewed_nodes.unionByName(
        other_nodes.join(neighbours, "node", "left_semi")
    )
    return stage(
        selected_nodes.select(
            "node", "doc_id", "digest", "copies", is_skewed.alias("may_merge")
        )
    )


def _verify_candidates(
    docs: DataFrame, nodes: DataFrame, config: Similarity
) -> DataFrame:
    """Run :func:`verify_tile` on each pair of blocks that still has candidates after screening."""
    min_matches = min_matches_per_step(config.threshold, config.tolerance)
    candidates, tiled_row_count = _find_candidates(nodes, config.block_texts)
    partner_blocks = _screen_buckets(candidates, tiled_row_count, min_matches)
    screened_nodes = candidates.drop("buckets").join(partner_blocks, "node")

    block = F.col("block")
    partner_block = F.col("partner_block")
    tile_keys = {
        "low": F.least(block, partner_block),
        "high": F.greatest(block, partner_block),
    }
    return (
        _join_document_values(docs, text_or_empty(), screened_nodes)
        .withColumn("partner_block", F.explode("partner_blocks"))
        .withColumns(tile_keys)
        .select(
            *tile_keys,
            side(block, partner_block),
            "node",
            "texts",
            "copies",
            "signature",
            "text",
        )
        .repartition(get_shuffle_partitions(docs), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: verify_tile(tile, min_matches, config.width, config.threshold),
            "node long, root long, linked_texts long, linked_rows long",
        )
    )


def _find_candidates(nodes: DataFrame, texts_per_block: int) -> tuple[DataFrame, int]:
    """Return the nodes that share a band, with their ``buckets`` and ``block``, and the row count after tiling.

    A node's block is its hash partition within its largest bucket. Near duplicates usually have the same largest bucket.
    """
    entries = nodes.select("node", "bytes", F.explode("sketch.bands").alias("bucket"))
    bucket_size = F.count("*")
    agg_exprs = [
        bucket_size.alias("size"),
        F.ceil(bucket_size / (texts_per_block * BLOCKS_PER_SLICE)).alias("slices"),
        F.ceil(
            F.greatest(bucket_size / texts_per_block, F.sum("bytes") / BLOCK_BYTES)
        ).alias("blocks"),
    ]
    shared_buckets = stage(
        entries.groupBy("bucket").agg(*agg_exprs).filter(F.col("size") > 1)
    )
    (tiled_row_count,) = shared_buckets.agg(
        F.sum(F.col("size") * F.col("slices"))
    ).first()

    buckets = F.collect_list(F.struct("size", "bucket", "slices", "blocks")).alias(
        "buckets"
    )
    node_buckets = (
        lookup_join(
            entries.drop("bytes"), shared_buckets, ["bucket"], "inner", row_count="size"
        )
        .groupBy("node")
        .agg(buckets)
    )
    largest_bucket = F.array_max("buckets")
    block = F.xxhash64(
        largest_bucket["bucket"], _hash_partition_id(largest_bucket["blocks"])
    )
    candidates = node_buckets.join(nodes, "node").withColumns(
        {"signature": F.col("sketch.signature"), "block": block}
    )
    return stage(candidates.drop("sketch", "bytes")), tiled_row_count or 0


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), num_partitions)


def _screen_buckets(
    candidates: DataFrame, tiled_row_count: int, min_matches: list[int]
) -> DataFrame:
    """Return each ``node`` with candidates that pass signature screening, and the ``partner_blocks`` containing them."""
    num_partitions = get_shuffle_partitions(candidates)
    node_slice = _hash_partition_id(F.col("slices"))
    other_slice = F.col("other_slice")
    tile_key = F.xxhash64(
        "bucket", F.least(node_slice, other_slice), F.greatest(node_slice, other_slice)
    )
    # Most tiles contain only two nodes, so batch many tiles into each Python UDF call.
    group_key = F.pmod(
        tile_key,
        F.lit(max(tiled_row_count // SIGNATURES_PER_GROUP, 4 * num_partitions)),
    )
    return (
        candidates.select("node", "digest", "block", "signature", F.inline("buckets"))
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            group_key.alias("group"),
            tile_key.alias("tile"),
            side(node_slice, other_slice),
            "node",
            "block",
            "signature",
        )
        # Repartition explicitly: Spark sizes partitions by bytes, but these rows are small and CPU-intensive.
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(
            lambda tiles: screen_candidates(tiles, min_matches),
            "node long, partner_blocks array<long>",
        )
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("partner_blocks"))).alias(
                "partner_blocks"
            )
        )
    )


def _join_document_values(
    docs: DataFrame, value: Column, targets: DataFrame
) -> DataFrame:
    """Add ``value`` from one matching row of ``docs`` to each (``doc_id``, ``digest``) pair in ``targets``.

    Including the id in the join key avoids skew from texts with many exact duplicates.
    """
    id_key = F.xxhash64(document_id()).alias("id_key")
    joined = docs.select(id_key, _digest(), value).join(
        targets.select(id_key, "*"), ["id_key", "digest"]
    )
    return joined.dropDuplicates(["id_key", "digest"])

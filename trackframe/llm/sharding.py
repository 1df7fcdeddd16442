"""Partition documents into byte-balanced shards, clustered by metadata, using the leaves of a k-d tree.

Each node is split along its widest dimension at the byte-weighted median, or at the corresponding quantile
if it covers an odd number of shards. The medians of all nodes in a level are computed together by
iteratively refining histograms over all rows. Full rows aren't shuffled until their shards are known.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trackframe.functions.columns import column, array_literal
from trackframe.functions.numbers import finite_or_null
from trackframe.llm.texts import document_id, text_or_empty
from trackframe.operators.joins import lookup_join
from trackframe.operators.numbering import with_row_index
from trackframe.workspace import stage

TARGET_BYTES = 1 << 30
ROW_BYTES = 16
# A row's split key in each dimension is its quantized coordinate followed by tie-breaker bits.
COORDINATES = 1 << 22
TIE_BITS = 40
# Duplicate texts are colocated up to this fraction of a shard. Larger groups are salted into GROUP_PARTS buckets.
MAX_UNSPLIT_GROUP_FRACTION = 0.01
GROUP_PARTS = 1 << 20
# Maximum histogram bins collected per pass, unless MIN_BINS per node requires more.
BINS_PER_PASS = 16_384
MIN_BINS = 16

# One dict per level, keyed by node ID (the node's first shard). Each value is
# (split dimension, minimum key of the right child, first shard of the right child).
SplitTree = list[dict[int, tuple[int, int, int]]]


@dataclass
class _MedianSearch:
    """Weighted median search state: the split key is ``wanted`` bytes into the key range ``[low, high]``."""

    dimension: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    def narrow(self, bins: Sequence[tuple[int, int, int]]) -> None:
        """Narrow the search to the ``(min key, max key, bytes)`` bin that contains the median."""
        *leading_bins, last_bin = sorted(bins)
        for low, high, bin_bytes in leading_bins:
            if self.wanted <= bin_bytes:
                break
            self.wanted -= bin_bytes
        else:
            low, high, bin_bytes = last_bin
        self.low, self.high = low, high
        if low == high:
            self.cut = low + (2 * self.wanted >= bin_bytes)


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    row_overhead: int = ROW_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot`` within it.

    A row's size is the UTF-8 length of its text (0 if null) plus ``row_overhead`` bytes. If ``num_shards``
    is omitted, it is derived from ``target_bytes``. Numeric ``dimensions`` preserve their order, with nulls
    and non-finite values first; other types are hashed, so only equal values are clustered.

    Duplicate texts use the metadata of their first row and share a shard, unless their total size exceeds both
    the largest document and 1% of a shard, in which case they may be split across adjacent shards. That limit
    also roughly bounds how far shard sizes deviate from the mean. Duplicate rows and rows with null IDs each get
    a slot, but rows with the same text and ID always share a shard. Small inputs may leave some shards empty.
    """
    assigned_df, num_shards = _place(
        docs, dimensions, num_shards, target_bytes, row_overhead
    )
    row_counts = dict(assigned_df.groupBy("shard").count().collect())
    shard_offsets = accumulate(
        (row_counts.get(shard, 0) for shard in range(num_shards)), initial=0
    )
    indexed_df = with_row_index(
        assigned_df.drop("group"), ["shard", "doc_id", "text_crc32"]
    )
    slot = F.col("row_index") - array_literal(shard_offsets, "long")[F.col("shard")]
    return indexed_df.select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    row_overhead: int = ROW_BYTES,
) -> DataFrame:
    """Write the shards assigned by :func:`shard_documents` to a new ``path`` and return the written rows.

    Each non-empty shard is one Parquet file in the partition directory ``shard=<number>``, with rows in slot
    order. All columns are preserved, except that an existing ``shard`` column is replaced.
    """
    assigned_df, num_shards = _place(
        docs, dimensions, num_shards, target_bytes, row_overhead
    )
    join_keys = ["doc_id", "group"]
    shard_lookup_df = stage(
        assigned_df.groupBy(*join_keys, "text_crc32", "shard").count()
    )
    keyed_df = docs.select(
        document_id(),
        F.xxhash64(text_or_empty()).alias("group"),
        F.struct("*").alias("doc"),
    )
    sorted_df = (
        lookup_join(keyed_df, shard_lookup_df, join_keys, "inner", row_count="count")
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "doc_id", "text_crc32")
        .select(
            *[F.col("doc")[name].alias(name) for name in docs.drop("shard").columns],
            "shard",
        )
    )
    sorted_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sorted_df.schema).parquet(path)


def _place(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int | None,
    target_bytes: int,
    row_overhead: int,
) -> tuple[DataFrame, int]:
    """Return the row metadata with an assigned ``shard`` column, and the number of shards."""
    if not dimensions or (num_shards is not None and num_shards < 1):
        raise ValueError("Sharding needs at least one dimension and one shard")
    df = stage(_compute_row_metadata(docs, dimensions, row_overhead))
    total, max_size, bounds = df.agg(
        F.sum("size"), F.max("size"), _min_max_ranges("point", len(dimensions))
    ).first()
    num_shards = num_shards or math.ceil((total or 1) / target_bytes)
    keyed_df = stage(
        _with_split_keys(
            df,
            bounds,
            max(max_size or 0, MAX_UNSPLIT_GROUP_FRACTION * (total or 0) / num_shards),
        )
    )
    return (
        keyed_df.withColumn(
            "shard",
            _route_to_shard(_build_split_tree(keyed_df, len(dimensions), num_shards)),
        ).drop("keys"),
        num_shards,
    )


def _compute_row_metadata(
    docs: DataFrame, dimensions: Sequence[str], row_overhead: int
) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return F.hash(column(name)).cast("double")
        return finite_or_null(column(name).cast("double"))

    points_df = docs.select(
        document_id(),
        text_or_empty(),
        F.array(*map(to_coordinate, dimensions)).alias("point"),
    )
    return points_df.select(
        "doc_id",
        (F.octet_length("text").cast("long") + row_overhead).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("group"),
        "point",
    )


def _min_max_ranges(array_col: str, num_dims: int) -> Column:
    values = [F.col(array_col)[dimension] for dimension in range(num_dims)]
    return F.array(*[F.array(F.min(value), F.max(value)) for value in values])


def _with_split_keys(
    df: DataFrame, bounds: Sequence[Sequence[float | None]], max_unsplit_bytes: float
) -> DataFrame:
    """Replace ``point`` with split ``keys``, which are identical for rows that must share a shard."""
    groups_df = df.groupBy("group").agg(
        F.min(F.struct("doc_id", "point"))["point"].alias("point"),
        F.sum("size").alias("group_bytes"),
        F.count("*").alias("copies"),
    )
    salt = F.when(
        F.col("group_bytes") > max_unsplit_bytes,
        F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_PARTS)),
    )
    tie_breaker = F.pmod(
        "group", F.lit((1 << TIE_BITS) - GROUP_PARTS)
    ) + salt.otherwise(0)

    def build_split_key(
        dimension: int, low: float | None, high: float | None
    ) -> Column:
        scale = (COORDINATES - 2) / (high - low) if low != high else 0.0
        coordinate = (
            F.floor(F.col("point")[dimension] * scale - (low or 0.0) * scale) + 1
        )
        return (
            F.shiftleft(
                F.least(F.coalesce(coordinate, F.lit(0)), F.lit(COORDINATES - 1)),
                TIE_BITS,
            )
            + tie_breaker
        )

    keys = F.array(
        *[
            build_split_key(dimension, *min_max)
            for dimension, min_max in enumerate(bounds)
        ]
    )
    joined_df = lookup_join(
        df.drop("point"), stage(groups_df), ["group"], "inner", row_count="copies"
    )
    return joined_df.select("doc_id", "size", "text_crc32", "group", keys.alias("keys"))


def _build_split_tree(df: DataFrame, num_dims: int, num_shards: int) -> SplitTree:
    tree: SplitTree = []
    shard_counts = {0: num_shards}
    root_widths: list[int] = []
    while max(shard_counts.values()) > 1:
        routed_df = df.withColumn("node", _route_to_shard(tree))
        searches = {}
        for node, size, bounds in (
            routed_df.groupBy("node")
            .agg(F.sum("size"), _min_max_ranges("keys", num_dims))
            .collect()
        ):
            widths = [(high >> TIE_BITS) - (low >> TIE_BITS) for low, high in bounds]
            root_widths = root_widths or widths
            if (shard_count := shard_counts[node]) > 1:
                relative_widths = [
                    width / max(root_width, 1)
                    for width, root_width in zip(widths, root_widths)
                ]
                split_dim = relative_widths.index(max(relative_widths))
                searches[node] = _MedianSearch(
                    split_dim,
                    *bounds[split_dim],
                    size * (shard_count // 2) / shard_count,
                )
        if not searches:
            break
        _find_medians(routed_df, searches)

        tree.append({})
        for node, search in searches.items():
            left_count = shard_counts[node] // 2
            shard_counts[node], shard_counts[node + left_count] = (
                left_count,
                shard_counts[node] - left_count,
            )
            tree[-1][node] = (search.dimension, search.cut, node + left_count)
    return tree


def _find_medians(df: DataFrame, searches: Mapping[int, _MedianSearch]) -> None:
    """Narrow each search in place to a single key, shrinking its range by a factor of ``MIN_BINS`` or more per pass."""
    while pending := {
        node: search for node, search in searches.items() if search.cut is None
    }:
        num_bins = max(BINS_PER_PASS // len(pending), MIN_BINS)
        ranges = {
            node: (s.dimension, s.low, s.high, (s.high - s.low) // num_bins + 1)
            for node, s in pending.items()
        }
        bin_spec = F.get(array_literal(_index_by_node(ranges), "array<long>"), "node")
        key = F.get("keys", bin_spec[0].cast("int"))
        low = bin_spec[1]
        high = bin_spec[2]
        bin_width = bin_spec[3]
        binned = df.filter(key.between(low, high)).groupBy(
            "node", F.call_function("div", key - low, bin_width)
        )
        histograms = defaultdict(list)
        for node, _, *bin_stats in binned.agg(
            F.min(key), F.max(key), F.sum("size")
        ).collect():
            histograms[node].append(bin_stats)
        for node, search in pending.items():
            search.narrow(histograms[node])


def _index_by_node(entries: Mapping[int, Sequence[int]]) -> list[Sequence[int] | None]:
    return [entries.get(node) for node in range(max(entries) + 1)]


def _route_to_shard(tree: SplitTree) -> Column:
    """Traverse the tree using a row's ``keys`` and return the first shard of the resulting node."""

    def descend(node: Column, level: Column) -> Column:
        split = F.get(level, node)
        dimension = split[0].cast("int")
        split_key = split[1]
        right_child = split[2].cast("int")
        return F.when(F.get("keys", dimension) >= split_key, right_child).otherwise(
            node
        )

    return F.aggregate(
        array_literal(map(_index_by_node, tree), "array<array<long>>"),
        F.lit(0),
        descend,
    )

"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling",
2024). Pieces are sorted by length and assigned round-robin to fixed-size groups. Each group therefore has the
length distribution of the whole corpus, and packing groups independently costs about one extra sequence each.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.llm.byte_bpe import ID_TYPE, Codec
from trackframe.llm.texts import Columns, document_id, flat_map_texts, text_or_empty
from trackframe.operators.numbering import with_row_index
from trackframe.workspace import stage_with_count

PIECES_PER_GROUP = 20_000


class OpenBins:
    """Open bins indexed by free space, with a segment tree tracking the maximum available in each range."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self._bins[free_space].append(bin_id)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each item in input order. A bin's id is the index of its first item."""
    bins = OpenBins(capacity)
    for index, length in enumerate(lengths):
        if not 0 < (length or 0) <= capacity:
            raise ValueError(f"A piece must have 1 to {capacity} tokens, not {length}")
        bin_id, free_space = bins.take_tightest(length) or (index, capacity)
        bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def split_into_pieces(
    docs: DataFrame, codec: Codec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Output columns: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, ``length``
    and the packed ``ids``. A null or empty text produces one piece containing only ``end_id``. Duplicate rows
    and rows with null ids each produce their own pieces. Other columns are dropped.
    """
    id_size = ID_TYPE.itemsize
    end_bytes = end_id.to_bytes(id_size, "little")

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        pieces = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = codec.encode(text) + end_bytes
            for piece_index, stop in enumerate(
                reversed(range(len(ids) // id_size, 0, -capacity))
            ):
                start = max(stop - capacity, 0)
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start * id_size : stop * id_size],
                    )
                )
        yield dict(zip(["doc_id", "piece", "start", "length", "ids"], zip(*pieces)))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_texts(
        docs.select(document_id(), text_or_empty()), split_batch, schema
    )


def pack(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, with at most ``capacity`` tokens per sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Existing ``sequence_id`` and ``offset``
    columns are overwritten and all others are preserved. Ties on length are broken by ``doc_id`` and ``piece``,
    so the result doesn't depend on partitioning.
    """
    pieces, piece_count = stage_with_count(pieces)
    sort_keys = [
        F.col("whole.length").desc(),
        F.col("whole.doc_id"),
        F.col("whole.piece"),
    ]
    ranked = with_row_index(
        pieces.select(F.struct("*").alias("whole")), sort_keys, "rank"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bin_ids, offsets = zip(*best_fit(group["length"].to_pylist(), capacity))
        return pa.table(
            {
                "rank": group["rank"],
                "sequence_id": group["rank"].take(bin_ids),
                "offset": offsets,
            }
        )

    num_groups = max(1, math.ceil(piece_count / pieces_per_group))
    grouped_pieces = ranked.select(
        "rank", "whole.length", (F.col("rank") % num_groups).alias("group")
    )
    assignments = grouped_pieces.groupBy("group").applyInArrow(
        pack_group, "rank long, sequence_id long, offset long"
    )
    packed_row = (
        F.col("whole")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        ranked.join(assignments, "rank")
        .select(packed_row.alias("whole"))
        .select("whole.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )

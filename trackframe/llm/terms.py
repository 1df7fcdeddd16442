"""Count the terms in a corpus and sum values precomputed for each distinct term.

A term is any unit of tokenization, such as a word, pre-token or byte n-gram. Term frequencies are highly skewed,
so documents are joined to a term table in two parts. The most frequent terms are broadcast, up to a fixed size
limit, and summed map-side. The remaining terms are shuffled as per-document frequencies.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.texts import Columns, document_id, flat_map_texts, text_or_empty
from trackframe.operators.joins import lookup_join
from trackframe.schemas import to_ddl
from trackframe.workspace import stage

MAX_BROADCAST_BYTES = 16 << 20
# For terms rarer or longer than these limits, broadcasting costs more than shuffling their occurrences.
MIN_BROADCAST_OCCURRENCES = 4
MAX_BROADCAST_TERM_BYTES = 256


class TermSpec(NamedTuple):
    """A term column's name and SQL type, and the function that tokenizes texts into lists of terms."""

    name: str
    type: str
    split: Callable[[pa.Array], pa.LargeListArray]


class TermValues(NamedTuple):
    """A materialized lookup ``table`` of terms, their corpus ``occurrences`` and the numeric columns in ``values``."""

    terms: TermSpec
    table: DataFrame
    values: Sequence[str]


def count_terms(docs: DataFrame, spec: TermSpec, **weights: Column) -> DataFrame:
    """Count each distinct term's ``occurrences`` and sum each integer document weight over those occurrences."""
    weight_cols = list(weights)

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        term_lists = spec.split(batch["text"])
        encoded = term_lists.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = term_lists.value_lengths().to_numpy()
        sums = {
            name: np.bincount(codes, batch[name].to_numpy().repeat(sizes)).astype(
                np.int64
            )
            for name in weight_cols
        }
        yield {spec.name: encoded.dictionary, "occurrences": np.bincount(codes), **sums}

    input_df = docs.select(
        text_or_empty(),
        *[weight.cast("double").alias(name) for name, weight in weights.items()]
    )
    sum_types = dict.fromkeys(["occurrences", *weight_cols], "long")
    partial_counts_df = flat_map_texts(
        input_df, count_batch, to_ddl({spec.name: spec.type, **sum_types})
    )
    return partial_counts_df.groupBy(spec.name).agg(
        *[F.sum(name).alias(name) for name in sum_types]
    )


def sum_term_values(docs: DataFrame, *sources: TermValues) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and the sum of each value column over the terms in its text.

    Terms missing from a lookup table contribute zero. Term and value column names must be unique across ``sources``.
    """
    sum_types = {
        name: _sum_type(source.table, name)
        for source in sources
        for name in source.values
    }
    broadcast_filters = [_is_common(source) for source in sources]
    partials_df = _sum_common_terms(docs, sources, broadcast_filters, sum_types)

    sums_df = partials_df.filter(F.isnull("frequency")).select(
        "row", "doc_id", "n_bytes", *sum_types
    )
    for (spec, table, value_cols), is_common in zip(sources, broadcast_filters):
        rare_df = partials_df.filter(F.isnotnull(spec.name)).select(
            "row", spec.name, "frequency"
        )
        joined_df = lookup_join(
            rare_df,
            table.filter(~is_common),
            [spec.name],
            "inner",
            row_count="occurrences",
        )
        weighted_df = joined_df.select(
            "row",
            *[(F.col("frequency") * F.col(name)).alias(name) for name in value_cols]
        )
        sums_df = sums_df.unionByName(weighted_df, allowMissingColumns=True)
    metadata_aggs = [F.max(name).alias(name) for name in ("doc_id", "n_bytes")]
    return (
        sums_df.groupBy("row")
        .agg(*metadata_aggs, *[F.sum(name).alias(name) for name in sum_types])
        .drop("row")
    )


def _sum_type(table: DataFrame, name: str) -> str:
    return table.select(F.sum(name)).dtypes[0][1]


def _is_common(source: TermValues) -> Column:
    """Build a predicate for the most frequent terms that fit ``MAX_BROADCAST_BYTES``, using a frequency histogram."""
    term_bytes = (
        F.octet_length(source.terms.name) if source.terms.type == "string" else F.lit(8)
    )
    is_eligible = (F.col("occurrences") >= MIN_BROADCAST_OCCURRENCES) & (
        term_bytes <= MAX_BROADCAST_TERM_BYTES
    )
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram_df = (
        source.table.filter(is_eligible)
        .groupBy(bucket)
        .agg(F.sum(term_bytes + 4 + 8 * len(source.values)))
    )
    remaining_bytes = MAX_BROADCAST_BYTES
    for bucket_id, bucket_bytes in sorted(histogram_df.collect(), reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return is_eligible & (bucket > bucket_id)
    return is_eligible


def _sum_common_terms(
    docs: DataFrame,
    sources: Sequence[TermValues],
    broadcast_filters: Sequence[Column],
    sum_types: dict[str, str],
) -> DataFrame:
    """For each document, emit one row of sums over broadcast terms and one ``frequency`` row per remaining term.

    A document's rows share a ``row`` ID. A single task writes them all, so the ID stays consistent if it is retried.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    lookups = [
        (
            spec,
            value_cols,
            broadcast(
                table.filter(is_common)
                .select(spec.name, *value_cols)
                .toArrow()
                .combine_chunks()
            ),
        )
        for (spec, table, value_cols), is_common in zip(sources, broadcast_filters)
    ]

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        sums = {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
        }
        for spec, value_cols, lookup in lookups:
            terms = spec.split(batch["text"])
            doc_idx = terms.value_parent_indices().to_numpy()
            term_idx = (
                pc.index_in(terms.values, lookup.value[spec.name])
                .fill_null(-1)
                .to_numpy()
            )
            for name in value_cols:
                lookup_values = np.append(lookup.value[name].to_numpy(), 0.0)
                sums[name] = np.bincount(doc_idx, lookup_values[term_idx], len(batch))
            rare = pa.table(
                {
                    "row": batch["row"].take(doc_idx[term_idx < 0]),
                    "term": terms.values.filter(term_idx < 0),
                }
            )
            rare = (
                rare.group_by(["row", "term"], use_threads=False)
                .aggregate([([], "count_all")])
                .combine_chunks()
            )
            for rare_batch in rare.to_batches():
                yield {
                    "row": rare_batch["row"],
                    spec.name: rare_batch["term"],
                    "frequency": rare_batch["count_all"],
                }
        yield sums

    input_df = docs.select(
        F.monotonically_increasing_id().alias("row"), document_id(), text_or_empty()
    )
    term_types = {source.terms.name: source.terms.type for source in sources}
    fields = {
        **dict.fromkeys(["row", "doc_id", "n_bytes", "frequency"], "long"),
        **term_types,
        **sum_types,
    }
    return stage(flat_map_texts(input_df, aggregate_batch, to_ddl(fields)))

"""Byte-level context-tree weighting (CTW) model (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. For each decision and each context of up to ``depth``
preceding bytes, a node counts the zeros and ones in the training texts. The node's weighted probability
is the mean of its Krichevsky-Trofimov probability and the product of its children's weighted probabilities,
giving a mixture over all pruned trees. Both depend only on counts, so the tree can be built from corpus n-grams.

Each tree level is a DataFrame with one row per *gram*: a context and its next byte, packed into an integer
with the next byte in the lowest position. A context has at most 256 grams and a gram has at most 256
extensions at the next level, so there are no hot keys.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.terms import TermSpec, TermValues, count_terms
from trackframe.llm.texts import as_lists, utf8_bytes
from trackframe.workspace import stage, stage_with_count

DEPTH = 4
MAX_DEPTH = 6
# This byte never occurs in UTF-8, so it serves as initial context padding and as the end-of-text symbol.
BOUNDARY = 0xFF
GRAMS_PER_GROUP = 20_000

_BITS = range(8)
# Columns for each bit of the predicted byte: the node's contribution to the bit's probability, the remaining
# weight for deeper nodes, and the node's log weighted probability (stored on one of its grams; 0 on the others).
_OWN, _LEFT, _EVIDENCE = (
    [f"{name}_{bit}" for bit in _BITS] for name in ("own", "left", "evidence")
)


def code_lengths(
    docs: DataFrame, is_training: Column, depth: int = DEPTH
) -> TermValues:
    """Train on the rows matching ``is_training`` and return the code length in ``bits`` of each gram in ``docs``.

    The model is fixed after training, so a text's code length is the sum over its grams.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    term_spec = TermSpec("gram", "long", partial(byte_grams, depth=depth))
    grams, gram_count = stage_with_count(
        count_terms(docs, term_spec, trained=is_training)
    )

    levels = [
        stage(_compute_level_weights(grams.select("gram", "trained"), gram_count))
    ]
    for length in range(depth, 0, -1):
        sum_exprs = [F.sum(name).alias(name) for name in ("trained", *_EVIDENCE)]
        parent_grams = (
            levels[0].groupBy(_last_bytes(length).alias("gram")).agg(*sum_exprs)
        )
        levels.insert(
            0, stage(_compute_level_weights(parent_grams, min(gram_count, 256**length)))
        )

    mixture = levels[0]
    for length, level in enumerate(levels[1:], 1):
        mixture = _mix_level(mixture, level, length)
    gram_bits = mixture.select(
        "gram", (-sum(F.log2(name) for name in _OWN)).alias("bits")
    )
    return TermValues(
        term_spec, stage(gram_bits.join(grams.drop("trained"), "gram")), ["bits"]
    )


def byte_grams(texts: pa.Array, depth: int) -> pa.LargeListArray:
    """Return one gram per byte of each text, plus one for end-of-text. ASCII letters are lowercased."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    text_starts = offsets[:-1] + np.arange(len(texts))
    grams = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(depth + 1):
        grams[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[text_starts] = BOUNDARY
    return as_lists(grams.view("<i8").ravel(), np.diff(offsets) + 1)


def _last_bytes(length: int) -> Column:
    return F.col("gram").bitwiseAND(256**length - 1)


def _compute_level_weights(grams: DataFrame, gram_count: int) -> DataFrame:
    """Compute node weights for one tree level, grouping by context hash to keep each context's grams together."""
    group_key = F.pmod(
        F.xxhash64(F.shiftright("gram", 8)), F.lit(gram_count // GRAMS_PER_GROUP + 1)
    )
    schema = ", ".join(
        [
            "gram long",
            "trained long",
            *(f"{name} double" for name in _OWN + _LEFT + _EVIDENCE),
        ]
    )
    return (
        grams.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(_compute_node_weights, schema)
    )


def _compute_node_weights(level: pa.Table) -> pa.Table:
    """Compute node weights for one group. A non-leaf ``level`` includes the summed log evidence of its children."""
    level = level.sort_by("gram")
    grams = level["gram"].to_numpy()
    counts = level["trained"].to_numpy()
    columns = {"gram": grams, "trained": counts}
    for bit in _BITS:
        is_one = (grams >> (7 - bit)) & 1
        _, first_indices, node_ids = np.unique(
            grams >> (8 - bit), return_index=True, return_inverse=True
        )
        zeros = np.bincount(node_ids, counts * (1 - is_one))
        ones = np.bincount(node_ids, counts * is_one)
        log_evidence = _log_kt(zeros, ones)
        weight = np.ones(len(first_indices))
        if _EVIDENCE[bit] in level.column_names:
            log_total = np.logaddexp(
                log_evidence, np.bincount(node_ids, level[_EVIDENCE[bit]].to_numpy())
            )
            log_evidence, weight = log_total - math.log(2), np.exp(
                log_evidence - log_total
            )

        kt_estimate = (np.where(is_one, ones[node_ids], zeros[node_ids]) + 0.5) / (
            zeros + ones + 1
        )[node_ids]
        columns[_OWN[bit]] = weight[node_ids] * kt_estimate
        columns[_LEFT[bit]] = 1 - weight[node_ids]
        columns[_EVIDENCE[bit]] = np.bincount(first_indices, log_evidence, len(grams))
    return pa.table(columns)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float)[inverse_indices]


def _mix_level(mixture: DataFrame, level: DataFrame, suffix_length: int) -> DataFrame:
    """Add ``level`` to the mixture of shallower levels, joining on the gram suffix and scaling by the remaining weight."""
    parents = mixture.select(
        F.col("gram").alias("suffix"), F.struct(*_OWN, *_LEFT).alias("above")
    )
    parent = F.col("above")
    return (
        level.withColumn("suffix", _last_bytes(suffix_length))
        .join(parents, "suffix")
        .select(
            "gram",
            *[
                (parent[prob] + parent[weight] * F.col(prob)).alias(prob)
                for prob, weight in zip(_OWN, _LEFT)
            ],
            *[(parent[weight] * F.col(weight)).alias(weight) for weight in _LEFT],
        )
    )

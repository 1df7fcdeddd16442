"""Evaluate document quality rules into a failure bitmask, using only built-in Spark functions.

Metrics are computed once per text, and each failed rule sets one bit. A policy is a mask over those bits, so
evaluating another policy or a single rule's impact reads only the small metrics table, never the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.texts import WORD, document_id, text_or_empty
from trackframe.workspace import stage

WINDOW_WORDS = 5
SYMBOL = r"[*#$%&|<>]"
WORD_WITHOUT_LETTERS = r"(?<!\S)[^\s\p{L}]++(?!\S)"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)

# Failure conditions. A rule's position is its bit in stored metrics, so append new rules and never change existing ones.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letterless_words > 60 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "brief": "n_words < 50",
    "some_symbols": "100 * n_symbols > 10 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules for rejecting documents. The version is recorded with each result."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"Unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate for metrics rows that pass every rule in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "few_letters",
        "short_words",
        "long_words",
    ),
)
STRICT = Policy("strict-1", (*STANDARD.rules, "brief", "some_symbols"))


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Materialize and return ``doc_id``, the ``METRIC_COLUMNS`` and ``failure_bits`` for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by five-word windows that occur more than once in the text. A null or empty text has all-zero metrics
    and fails ``too_few_words``. Duplicate rows and rows with null ids are preserved. Other columns are dropped.
    """
    metrics = _evaluate_rules(docs, document_id())
    return stage(metrics.withColumnRenamed("carried", "doc_id"))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``. All columns are passed through rule evaluation to avoid a shuffle."""
    return (
        _evaluate_rules(docs, F.struct("*")).filter(policy.keeps()).select("carried.*")
    )


def ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Report the impact on ``policy`` of each rule that at least one document fails.

    ``n_failing`` counts the documents that fail the ``rule``. ``n_decided`` counts those whose outcome would change
    if only this rule were disabled (or enabled, when not ``in_policy``), and ``words_decided`` is their total word
    count. ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all and by any of the failing
    documents, respectively.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        ]
    )
    failure_bits = F.col("failure_bits")
    bit = F.col("bit")
    other_failures = failure_bits.bitwiseXOR(bit)
    is_decisive = (other_failures.bitwiseAND(policy.mask) == 0).cast("int")
    return (
        failure_counts.select("*", F.inline(rules))
        .filter(failure_bits.bitwiseAND(bit) != 0)
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum("docs").alias("n_failing"),
            F.sum(is_decisive * F.col("docs")).alias("n_decided"),
            F.sum(is_decisive * F.col("words")).alias("words_decided"),
            F.bit_and(other_failures).alias("always_with"),
            F.bit_or(other_failures).alias("ever_with"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split_exprs = {
        "words": F.regexp_extract_all(text, F.lit(WORD), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    }
    metric_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(text, F.lit(WORD_WITHOUT_LETTERS)),
    }
    metrics_struct = F.struct(
        *[metric_exprs[name].cast("long").alias(name) for name in METRIC_COLUMNS]
    )
    failure_bits = sum(
        F.expr(RULES[name]).cast("long") * bit for name, bit in RULE_BITS.items()
    )
    return (
        docs.select(passthrough_col.alias("carried"), text_or_empty())
        .withColumns(split_exprs)
        # The generator blocks predicate pushdown, which would otherwise recompute the metrics for every rule.
        .select("carried", F.inline(F.array(metrics_struct)))
        .withColumn("failure_bits", failure_bits)
    )


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, finding candidates cheaply by hash and verifying them by exact text."""

    def get_window_words(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window_words(start)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_window_words(start)), 32) + start,
    )
    candidates = _find_duplicates(keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicates(
        F.transform(candidates, decode_window), lambda candidate: candidate["words"]
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        _evaluate_once(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose ``key`` occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _evaluate_once(F.sort_array(items), select_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referencing it directly in a lambda would recompute it per element."""
    return F.transform(F.array(value), func)[0]

"""Test quality metrics and policies against Python and SQL reference implementations."""

from collections import Counter
from functools import reduce
from operator import and_, or_

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs, random_text, read_rows, words_of
from trackframe.llm import quality, queries, statements, tables


def expected_metrics(text: str | None) -> tuple[int, ...]:
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_metrics_match_python_reference(odd_docs):
    metrics = quality.build_quality_metrics(odd_docs).select(
        "doc_id", *quality.METRIC_COLUMNS[:5]
    )
    assert_same_rows(
        metrics, [(doc_id, *expected_metrics(text)) for doc_id, text in EDGE_CASE_ROWS]
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(300_000)))
    assert collect_rows(
        quality.build_quality_metrics(make_docs(spark, [(1, text)])).select(
            "n_repeat_words"
        )
    ) == [(0,)]


def test_verdicts_match_sql_reference_and_labels(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows(verdicts, run_sql(sample_dir, statements.QUALITY_VERDICTS))

    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.kept != row.base_failed for row in verdicts if labels.get(row.doc_id) == 1
    )
    low_quality_kept = [row.kept for row in verdicts if labels.get(row.doc_id) == 0]
    assert sum(low_quality_kept) < 0.05 * len(low_quality_kept)


def test_each_rule_sets_its_own_bit_and_policies_differ_only_by_mask(spark):
    failing_texts = {
        "too_few_words": random_text(1, 9),
        "repeated_passages": " ".join([random_text(2, 30)] * 2),
        "many_symbols": random_text(3, 60).replace(" ", "# "),
        "repeated_lines": "".join(
            f"{random_text(n, 20)}\nhome\nmenu\n" for n in range(9)
        ),
        "mostly_capitals": random_text(4, 60).upper(),
        "few_letters": " ".join(map(str, range(100, 160))),
        "short_words": " ".join(random_text(5, 20).replace(" ", "")),
        "long_words": " ".join(random_text(n, 9).replace(" ", "") for n in range(60)),
        "brief": random_text(6, 10),
        "some_symbols": random_text(7, 60).replace(" ", "# ", 8),
    }
    metrics = quality.build_quality_metrics(
        make_docs(spark, [*enumerate(failing_texts.values()), (10, random_text(8, 60))])
    )

    bits = dict(collect_rows(metrics.select("doc_id", "failure_bits")))
    assert [bits[i] & quality.STANDARD.mask for i in range(8)] == [
        1 << i for i in range(8)
    ]
    assert [bits[8], bits[9], bits[10]] == [
        quality.RULE_BITS["brief"],
        quality.RULE_BITS["some_symbols"],
        0,
    ]
    for policy, first_passing_id in [
        (quality.BASE, 2),
        (quality.STANDARD, 8),
        (quality.STRICT, 10),
    ]:
        passing_df = (
            quality.apply_policy(metrics, policy)
            .filter("kept")
            .select("doc_id", "policy")
        )
        assert_same_rows(
            passing_df,
            [(doc_id, policy.version) for doc_id in range(first_passing_id, 11)],
        )


def test_ablations_match_toggling_each_rule(spark, sample_dir):
    metrics = (
        quality.build_quality_metrics(tables.documents(spark, sample_dir))
        .select("failure_bits", "n_words")
        .collect()
    )
    mask, expected = quality.STANDARD.mask, []
    for rule, bit in quality.RULE_BITS.items():
        flipped_lengths = [
            n_words
            for bits, n_words in metrics
            if bool(bits & mask) != bool(bits & (mask ^ bit))
        ]
        if other_bits := [bits ^ bit for bits, _ in metrics if bits & bit]:
            cofailure_masks = reduce(and_, other_bits), reduce(or_, other_bits)
            expected.append(
                (
                    rule,
                    bool(mask & bit),
                    len(other_bits),
                    len(flipped_lengths),
                    sum(flipped_lengths),
                    *cofailure_masks,
                )
            )

    assert_same_rows(queries.quality_ablations(spark, sample_dir), expected)


def test_filter_preserves_rows_without_udfs_shuffles_or_recomputation(odd_docs, capsys):
    filtered_df = quality.filter_by_policy(odd_docs)

    passing_ids = (
        quality.apply_policy(quality.build_quality_metrics(odd_docs))
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(filtered_df.select("doc_id"), passing_ids)
    assert (
        filtered_df.columns == odd_docs.columns
        and not filtered_df.isEmpty()
        and filtered_df.exceptAll(odd_docs).isEmpty()
    )
    plan = get_physical_plan(filtered_df, capsys)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("array_distinct") == plan.count("split(") == 1


def test_handles_empty_input_and_rejects_unknown_rules(no_docs):
    assert (
        quality.ablations(quality.build_quality_metrics(no_docs)).isEmpty()
        and quality.filter_by_policy(no_docs).isEmpty()
    )
    with pytest.raises(ValueError, match="typo"):
        quality.Policy("mine-1", ("typo",))

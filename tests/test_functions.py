"""Tests comparing column functions with Python and NumPy. The malformed bytes and dirty text are synthetic."""

from datetime import UTC, date, datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from trackframe.functions import labels, numbers, text

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def evaluate(
    spark, function, values: list, data_type: pa.DataType | None = None
) -> list:
    df = spark.createDataFrame(pa.table({"the.value": pa.array(values, data_type)}))
    return [result for (result,) in collect_rows(df.select(function("the.value")))]


@few_examples
@given(
    st.lists(
        st.text(st.sampled_from([*text.WHITESPACE, *"\0a\u200b\ufeffé\U0001f3b5"])),
        min_size=30,
    )
)
def test_clean_text_matches_python(spark, texts):
    assert evaluate(spark, text.clean_text, texts) == [
        value.replace("\0", "").strip() or None for value in texts
    ]


@few_examples
@given(st.lists(st.binary(max_size=6), min_size=50))
def test_decode_text_matches_python(spark, values):
    assert evaluate(spark, text.decode_text, values) == [
        value.decode(errors="replace") for value in values
    ]


@few_examples
@given(
    st.lists(st.integers(-(10**6), 10**6).map(lambda n: n / 2000), min_size=50),
    st.integers(0, 3),
)
def test_round_to_matches_numpy(spark, values, decimals):
    rounded = evaluate(spark, lambda column: numbers.round_to(column, decimals), values)
    assert rounded == np.round(values, decimals).tolist()


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (numbers.nan_to_null, [(nan, None), (0.0, 0.0), (-inf, -inf), (None, None)]),
        (
            numbers.finite_or_null,
            [(nan, None), (inf, None), (-inf, None), (-1.5, -1.5)],
        ),
        (numbers.clean_year, [(0, None), (-1, None), (1, 1), (None, None)]),
        (
            lambda column: numbers.cast_number(column, "int"),
            [(2.9, 2), (-2.9, -2), (nan, None), (3e9, None)],
        ),
        (
            numbers.parse_year,
            [
                (" 1999 ", 1999),
                ("1851*", None),
                ("-3.9", -3),
                ("2e3", 2000),
                ("3e9", None),
            ],
        ),
        (
            numbers.parse_year,
            [
                ("1999." + "9" * 22, 1999),
                ("-1." + "9" * 25 + "e3", -1999),
                ("." + "9" * 25, 0),
            ],
        ),
        (
            numbers.parse_year,
            [
                ("0.00195e6", 1950),
                ("195099e-2", 1950),
                ("7.", 7),
                (".", None),
                ("e5", None),
            ],
        ),
        (
            numbers.parse_number,
            [(".5", 0.5), ("NaN", None), ("1d", None), ("1\n", None), ("\u0663", None)],
        ),
        (
            lambda column: numbers.parse_number(column, "bigint"),
            [
                (f"{2**63 - 1}.9", 2**63 - 1),
                (str(2**63), None),
                ("1e-999999999", 0),
                ("1e999999999", None),
            ],
        ),
        (numbers.to_minutes, [(59.96, 1.0), (90.25, 1.5), (None, None)]),
        (
            lambda column: numbers.band_start(column, 20),
            [(139.99, 120), (140.0, 140), (inf, None), (nan, None)],
        ),
        (numbers.decade, [(1999, 1990), (2**31 - 1, 2**31 - 8), (None, None)]),
        (
            numbers.utc_day,
            [(datetime(1969, 12, 31, 23, 59, 59, 9, UTC), date(1969, 12, 31))],
        ),
        (
            labels.key_label,
            [(0, "C"), (1, "C#/Db"), (11, "B"), (12, "Unknown"), (None, "Unknown")],
        ),
        (labels.mode_label, [(0, "Minor"), (1, "Major"), (-1, "Unknown")]),
        (labels.time_signature_label, [(3, "3/4"), (0, "0/4"), (None, None)]),
        (labels.tempo_band_label, [(0, "0-19 BPM"), (120, "120-139 BPM")]),
        (labels.duration_band_label, [(0, "0-1 min"), (180, "3-4 min")]),
        (
            lambda column: labels.fill_default(column, "None given"),
            [(None, "None given"), ("", "")],
        ),
        (
            text.sample_titles,
            [(["b", "a", None, "B", "a", "d", "c", "e"], "B, a, b, c, d"), (None, "")],
        ),
        (
            text.is_valid_pattern,
            [("a|b", True), ("(", False), (r"\p{Lu}", True), (None, True)],
        ),
    ],
)
def test_edge_cases(spark, function, cases):
    values, expected = zip(*cases)
    assert evaluate(spark, function, list(values)) == list(expected)


def test_unit_hash_is_uniform_and_depends_on_seed(spark):
    paths = [f"a/{i}.h5" for i in range(20_000)]
    first, second = (
        evaluate(spark, lambda column: numbers.unit_hash(column, seed), paths)
        for seed in (1, 2)
    )
    counts, _ = np.histogram(first, bins=10, range=(0, 1))
    assert counts.sum() == len(paths) and abs(counts - 2000).max() < 200
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03

"""Test CSV reading and writing against Python's csv module. All adversarial input is synthetic."""

import csv
import gzip
from collections import defaultdict
from itertools import product
from pathlib import Path

import pytest

from tests import brute_force
from tests.builders import write_tree
from tests.collections_built import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    csv_line,
    write_table,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from trackframe.errors import SourceError
from trackframe.jobs import csv_tables, exports
from trackframe.plans.csv_tables import parse_indicators, get_units_rows, cast_columns
from trackframe.plans.explore import CatalogFilter
from trackframe.queries import inputs, sql
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS
from trackframe.sources.csv_files import (
    read_csv,
    read_csv_records,
    write_csv,
    write_csv_indexed,
)

SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\0", "#", "a"]
TEXTS = [text for text in EDGE_CASE_TEXTS if text] + [
    "".join(p) for n in (1, 2, 3) for p in product(SPECIAL_CHARS, repeat=n)
]


def read_part_files(folder: str) -> list[list[list[str]]]:
    """Return the records of each part file, including the header, in filename order."""
    parts = []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def records_of(folder: str) -> list[list[str]]:
    return [record for part in read_part_files(folder) for record in part[1:]]


def csv_file(lines: list[list]) -> bytes:
    return "".join(csv_line(line) + "\n" for line in lines).encode()


def test_text_round_trips_through_python_and_spark_readers(spark, tmp_path):
    rows = [(text, None, text) for text in TEXTS]

    written = write_csv(
        spark.createDataFrame(rows, "first string, gap string, last string"), tmp_path
    )

    assert sorted(records_of(written.folder)) == sorted(
        [text, "", text] for text in TEXTS
    )
    assert_same_rows(written.read(), rows)


def test_packed_lines_parse_like_files(spark, tmp_path):
    lines = [
        ["a", "b"],
        *([text, text] for text in TEXTS),
        ["short"],
        ["1", "2", "surplus"],
    ]
    packed = [
        {"file_id": 1, "line_no": line_no, "line": csv_line(line)}
        for line_no, line in enumerate(lines)
    ]
    write_table(tmp_path / "lines.parquet", TABLE_SCHEMAS["indicator_csv"], packed)
    write_tree(tmp_path, {"lines.csv": csv_file(lines)})

    expected = [
        (line_no, *[*line, None][:2]) for line_no, line in enumerate(lines) if line_no
    ]
    for name in ("lines.parquet", "lines.csv"):
        assert_same_rows(
            read_csv_records(spark, tmp_path / name, "file_id").drop("file_id"),
            expected,
        )


def test_malformed_line_does_not_corrupt_next_record(spark, tmp_path):
    lines = ["a,b", *['"never closed,x', "ok,1", "x,y\uffff", "ok,1"] * 40]
    packed = [
        {"file_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    write_table(tmp_path / "lines.parquet", TABLE_SCHEMAS["indicator_csv"], packed)

    records = read_csv_records(spark, tmp_path / "lines.parquet", "file_id").collect()

    assert [(row.a, row.b) for row in records if row.line_no % 2 == 0] == [
        ("ok", "1")
    ] * 80


def test_packed_lines_preserve_unicode_noncharacters(spark, tmp_path):
    texts = ["".join(chars) for chars in product('\uffff\ufffe+-"', repeat=3)]
    lines = [["a", "b"], *([text, text] for text in texts)]
    packed = [
        {"file_id": 1, "line_no": line_no, "line": csv_line(line)}
        for line_no, line in enumerate(lines)
    ]
    write_table(tmp_path / "lines.parquet", TABLE_SCHEMAS["indicator_csv"], packed)

    assert_same_rows(
        read_csv_records(spark, tmp_path / "lines.parquet", "file_id").select("a", "b"),
        lines[1:],
    )


def test_numbers_round_trip_exactly_and_nan_becomes_null(spark, tmp_path):
    numbers = [1e-05, 0.1 + 0.2, -1e300, float("inf"), float("-inf")]
    df = spark.createDataFrame(
        list(enumerate([float("nan"), *numbers])), "n int, value double"
    )
    assert sorted(collect_rows(write_csv(df, tmp_path).read())) == list(
        enumerate([None, *numbers])
    )


def test_type_inference_is_opt_in_and_supports_custom_separator(spark, tmp_path):
    write_tree(
        tmp_path,
        {"a.csv": b";Population (GB+NI);rate;note\r\n0;12;4.5;n/a\r\n1;13;;7\r\n"},
    )
    assert {dtype for _, dtype in read_csv(spark, tmp_path, sep=";").dtypes} == {
        "string"
    }
    inferred = read_csv(spark, tmp_path, sep=";", infer_types=True)
    assert inferred.dtypes == [
        ("_c0", "int"),
        ("Population (GB+NI)", "int"),
        ("rate", "double"),
        ("note", "string"),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_indexed_export_is_sorted_with_unnamed_index_column(
    spark, tmp_path, many_partitions, single_file
):
    df = spark.range(200).selectExpr("1000 - id AS value")

    written = write_csv_indexed(df, tmp_path, ["value"], single_file=single_file)

    assert {tuple(part[0]) for part in read_part_files(written.folder)} == {
        ("", "value")
    }
    assert (len(read_part_files(written.folder)) == 1) == single_file
    assert records_of(written.folder) == [
        [str(index), str(801 + index)] for index in range(200)
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_catalog_export_preserves_sort_order(
    spark, awkward_dir, tmp_path, many_partitions, single_file
):
    catalog_filter = CatalogFilter(year_to=2009, search_term="song")

    written = exports.export_catalog(
        inputs.songs(spark, awkward_dir), tmp_path, catalog_filter, single_file
    )

    query = f"FROM ({sql.load_statement('sorted_catalog')}) WHERE year <= 2009 AND title ILIKE '%song%' ORDER BY position"
    expected = [
        song_id or "" for song_id in run_sql(awkward_dir, query)["song_id"].to_pylist()
    ]
    assert [record[0] for record in records_of(written.folder)] == expected


def test_empty_export_replaces_previous_export_and_writes_header(
    spark, awkward_dir, tmp_path
):
    songs = inputs.songs(spark, awkward_dir)
    exports.export_artists(songs, tmp_path, CatalogFilter())
    assert read_csv(spark, tmp_path).count() == 20

    written = exports.export_artists(
        songs, tmp_path, CatalogFilter(search_term="no such words")
    )

    assert read_part_files(written.folder) == [
        [["artist_name", "peak_song_hotttnesss", "track_count", "sample_titles"]]
    ]
    assert read_csv(spark, tmp_path).count() == 0


def test_export_files_merge_and_stack_by_position_across_parts(spark, tmp_path):
    def make_export(fields, value_column, values):
        return csv_file(
            [
                ["", *fields],
                *(
                    [99, *(n if name == value_column else "" for name in fields)]
                    for n in values
                ),
            ]
        )

    write_tree(
        tmp_path,
        {
            "analysis/part-99999.csv": make_export(ANALYSIS_FIELDS, "key", range(12)),
            "analysis/part-100000.csv": make_export(
                ANALYSIS_FIELDS, "key", range(12, 40)
            ),
            "metadata.csv": make_export(METADATA_FIELDS, "title", range(30)),
        },
    )
    sources = (tmp_path / "analysis", tmp_path / "metadata.csv")

    merged = csv_tables.merge_exports(spark, *sources, tmp_path / "merged").read()
    assert_same_rows(
        merged.select("row_index", "key", "title"), [(n, n, str(n)) for n in range(30)]
    )
    stacked = csv_tables.stack_exports(spark, *sources).select(
        "row_index", "key", "title"
    )
    assert collect_rows(stacked) == [(n, n, None) for n in range(40)] + [
        (40 + n, None, str(n)) for n in range(30)
    ]


def test_read_inferred_casts_columns_to_inferred_types(spark, tmp_path):
    lines = [
        ["", "whole", "huge", "mixed", "padded", "blank"],
        [0, "+7", 2**63, 1, " 1", ""],
        [1, -3, 1, "2e1", 2, ""],
    ]
    write_tree(tmp_path, {"a.csv": csv_file(lines)})

    df = csv_tables.read_inferred(spark, tmp_path / "a.csv").rows.drop(
        "export_id", "line_no"
    )

    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(df, [(7, 2.0**63, 1.0, " 1", None), (-3, 1.0, 20.0, "2", None)])


def test_indicator_cleaning_writes_valid_rows_and_reports_input_stats(spark, tmp_path):
    header = ["Description", "Population (GB+NI)", "Unemployment rate", "No. of mills"]
    lines = [
        header,
        ["Units", "000s", "%", "x"],
        [1900, 100, "", "x"],
        [1901, 101, 4.5, ""],
        ["", 103, 5.5, "x"],
    ]
    source = write_tree(tmp_path / "in", {"north.csv": csv_file(lines)})

    cleaned = csv_tables.clean_indicator_csv(
        spark, source, tmp_path / "out", single_file=True
    )

    assert (cleaned.input_rows, cleaned.input_columns) == (4, header)
    assert [record[1:] for record in records_of(cleaned.written.folder)] == [
        ["1901", "101", "4.5"]
    ]
    with pytest.raises(SourceError, match="Wages"):
        csv_tables.clean_indicator_csv(
            spark, source, tmp_path / "out", {"Description": "year", "Wages": "wages"}
        )


def test_input_rows_are_counted_when_output_is_empty(spark, tmp_path):
    text = b"Description,Population (GB+NI),Unemployment rate\nUnits,000s,%\n\n"
    source = write_tree(tmp_path / "in", {"north.csv": text})
    for single_file in (False, True):
        assert (
            csv_tables.clean_indicator_csv(
                spark, source, tmp_path / "out", single_file=single_file
            ).input_rows
            == 2
        )


def unpack_to_csv_files(data_dir: str, table: str, folder: Path) -> str:
    """Write a packed table as one CSV file per ID and return the output directory."""
    files = defaultdict(bytes)
    for file_id, _, line in sorted(
        tuple(row.values()) for row in brute_force.table_rows(data_dir, table)
    ):
        files[f"{file_id}.csv"] += f"{line}\n".encode()
    return write_tree(folder / table, files)


def test_csv_file_results_match_packed_table_results(spark, sample_dir, tmp_path):
    def run_reference_sql(name: str, projection: str = "*", condition: str = "true"):
        return run_sql(
            sample_dir,
            f"SELECT {projection} FROM ({sql.load_statement(name)}) WHERE {condition}",
        )

    tables = ("analysis_csv", "metadata_csv", "indicator_csv")
    analysis, metadata, indicators = (
        unpack_to_csv_files(sample_dir, table, tmp_path) for table in tables
    )
    export_projection, file_projection = (
        f"* REPLACE ({name}::VARCHAR AS {name})" for name in ("export_id", "file_id")
    )

    merged = csv_tables.merge_exports(spark, analysis, metadata, tmp_path / "merged")
    assert_same_rows(
        merged.read(), run_reference_sql("merge_exports_by_position", export_projection)
    )
    assert_same_rows(
        csv_tables.stack_exports(spark, analysis, metadata),
        run_reference_sql("stack_exports"),
    )
    expected_types = run_reference_sql(
        "csv_type_inference", "* EXCLUDE (source)", "source = 'metadata_csv'"
    )
    assert_same_rows(csv_tables.read_inferred(spark, metadata).columns, expected_types)
    cleaned = csv_tables.clean_indicator_csv(spark, indicators, tmp_path / "cleaned")
    assert_same_rows(
        cleaned.written.read(),
        run_reference_sql("indicator_csv_clean", file_projection),
    )
    records = csv_tables.read_indicators(spark, indicators)
    key_columns = ["file_id", "line_no"]
    assert_same_rows(
        parse_indicators(records, key_columns),
        run_reference_sql("indicator_parse_numbers", file_projection),
    )
    assert_same_rows(
        get_units_rows(records, key_columns),
        run_reference_sql("indicator_units", file_projection),
    )


def test_blank_lines_and_unescaped_quotes_preserve_record_numbering(spark, tmp_path):
    text = '\ufeffa,b\r\n\r\n12" mix,x\r\n"two\r\n\r\nlines","a ""quote"""\r\nlast,y'.encode()
    write_tree(
        tmp_path,
        {
            "plain.csv": text,
            "deep/zipped.csv.gz": gzip.compress(text),
            "_SUCCESS": b"x",
        },
    )

    records = [
        (1, None, None),
        (2, '12" mix', "x"),
        (3, "two\r\n\r\nlines", 'a "quote"'),
        (4, "last", "y"),
    ]
    expected = [
        (name, *record) for name in ("plain", "deep/zipped") for record in records
    ]
    assert_same_rows(
        read_csv_records(spark, tmp_path, "file").select("file", "line_no", "a", "b"),
        expected,
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_tree(tmp_path, {"1.csv": b"a,b\n1,2\n", "2.csv": b'"a","b"\n1,2\n'})
    assert read_csv_records(spark, tmp_path, "file").count() == 2
    write_tree(tmp_path, {"3.csv": b"b,a\n2,1\n"})
    with pytest.raises(SourceError, match="'3' has b,a"):
        read_csv_records(spark, tmp_path, "file")


def test_double_cast_accepts_only_decimals_and_infinities(spark):
    cases = {
        "12d": None,
        "3f": None,
        "0x1p3": None,
        "NaN": None,
        " 1.5e1 ": 15.0,
        "-inf": float("-inf"),
    }
    df = spark.createDataFrame(
        [(text, text) for text in cases], "text string, value string"
    )
    assert_same_rows(cast_columns(df, {"value": "double"}), list(cases.items()))

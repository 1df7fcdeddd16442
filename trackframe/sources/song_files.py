"""Read selected fields from song files.

Python tasks only extract raw values from each container. Text decoding, numeric casts and
validation run as Spark expressions over that output.
"""

from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import cast_number
from trackframe.functions.text import decode_text, empty_to_null
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS, TIMING_FIELDS, Fields
from trackframe.sources.containers import (
    ANALYSIS,
    CORRUPT_FILE_ERRORS,
    METADATA,
    YEARS,
    ContainerReader,
    as_bytes,
    detect_container_format,
    format_error,
)
from trackframe.sources.tasks import flat_map_files

FILE_COLUMNS = ("source_file", "modified_at", "size_bytes")
TABLE_FIELDS = {
    METADATA: METADATA_FIELDS,
    ANALYSIS: ANALYSIS_FIELDS,
    YEARS: {"year": "int"},
}
FIELD_TYPES = {
    **METADATA_FIELDS,
    **ANALYSIS_FIELDS,
    **TABLE_FIELDS[YEARS],
    **TIMING_FIELDS,
}

_HAS_ROW_COLUMNS = {
    METADATA: "_has_metadata",
    ANALYSIS: "_has_analysis",
    YEARS: "_has_year_row",
}
_MISSING_ROW_REASONS = {METADATA: "no_metadata", ANALYSIS: "no_analysis"}


def scan_fields(
    files_df: DataFrame,
    field_names: Collection[str],
    *,
    all_rows: bool = False,
    strict_year: bool = False,
) -> DataFrame:
    """Read the requested fields of each file's first song, preserving NaN, blank strings and year 0.

    With ``all_rows``, return one row per song, where ``row_index`` is its position in the file's tables.
    Bar, beat and tatum times are returned as full arrays. Only datasets with a requested field are read.

    ``reason`` is null for a valid row. Otherwise it is the first match among ``unreadable``, ``no_metadata``,
    ``no_analysis`` and ``missing_field``, explained in ``detail``. ``year`` is optional, but with
    ``strict_year`` it may be missing only if the year table is absent or has no row for the song.
    """
    return select_fields(
        read_raw(files_df, field_names, all_rows=all_rows),
        field_names,
        strict_year=strict_year,
    )


def filter_valid_records(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.filter(F.isnull("reason"))


def skipped(scanned_df: DataFrame) -> DataFrame:
    """Return the files rejected by a scan, each with its reject reason."""
    return scanned_df.filter(F.isnotnull("reason")).select(
        "source_file", "size_bytes", "reason", "detail"
    )


def read_raw(
    files_df: DataFrame, field_names: Collection[str], *, all_rows: bool = False
) -> DataFrame:
    """Extract raw values for :func:`scan_fields`: text as bytes, numbers as doubles, missing fields as null."""
    fields_by_table = _group_fields_by_table(field_names)
    timing_fields = {
        name: data_type
        for name, data_type in TIMING_FIELDS.items()
        if name in field_names
    }
    value_fields = dict(timing_fields)
    for path, fields in fields_by_table.items():
        value_fields[_HAS_ROW_COLUMNS[path]] = "boolean"
        value_fields |= {
            name: "binary" if data_type == "string" else "double"
            for name, data_type in fields.items()
        }
    null_values = [None] * len(value_fields)
    reader = ContainerReader()

    def read_song_rows(stream: BinaryIO) -> Iterator[tuple]:
        # Read outside the try block so that a storage error fails the task instead of marking the file corrupt.
        content = stream.read()
        try:
            with reader.open(content) as load:
                tables = [load(path) for path in fields_by_table]
                timing_arrays = [
                    _to_float_list(load(f"analysis/{name}")) for name in timing_fields
                ]
        except CORRUPT_FILE_ERRORS as exc:
            yield 0, None, format_error(exc), *null_values
            return
        song_count = (
            len(tables[0]) if all_rows and tables and tables[0] is not None else 0
        )
        for index in range(max(song_count, 1)):
            row = [index, detect_container_format(content), None, *timing_arrays]
            for table, fields in zip(tables, fields_by_table.values()):
                row += _extract_row_values(table, index, fields)
            yield tuple(row)

    schema = {
        "row_index": "int",
        "container": "string",
        "_fault": "string",
        **value_fields,
    }
    return flat_map_files(files_df, read_song_rows, schema, keep=FILE_COLUMNS)


def select_fields(
    raw_df: DataFrame, field_names: Collection[str], *, strict_year: bool = False
) -> DataFrame:
    """Select, cast and validate fields from :func:`read_raw` output, which can be reused across selections."""
    reason, detail = _reject_reason_and_detail(field_names, strict_year)
    typed_columns = [_cast_field(name).alias(name) for name in field_names]
    return raw_df.select(
        *FILE_COLUMNS,
        "row_index",
        "container",
        reason.alias("reason"),
        detail.alias("detail"),
        *typed_columns,
    )


def _group_fields_by_table(field_names: Collection[str]) -> dict[str, Fields]:
    if unknown := sorted(set(field_names) - set(FIELD_TYPES)):
        raise ValueError(f"Song files have no fields named {unknown}")
    fields_by_table = {
        path: {n: fields[n] for n in fields if n in field_names}
        for path, fields in TABLE_FIELDS.items()
    }
    return {path: fields for path, fields in fields_by_table.items() if fields}


def _to_float_list(dataset: np.ndarray | None) -> list[float] | None:
    return None if dataset is None else dataset.astype(float).tolist()


def _to_float_or_none(value: object) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _extract_row_values(table: np.ndarray | None, index: int, fields: Fields) -> list:
    """Return a flag for whether the row at ``index`` exists, followed by the requested field values."""
    has_row = table is not None and index < len(table)
    row = (
        dict(zip(table.dtype.names, table.item(index)))
        if has_row and table.dtype.names
        else {}
    )
    values = [has_row]
    for name, data_type in fields.items():
        convert = as_bytes if data_type == "string" else _to_float_or_none
        values.append(convert(row[name]) if name in row else None)
    return values


def _cast_field(name: str) -> Column:
    data_type = FIELD_TYPES[name]
    if data_type == "string":
        return decode_text(name)
    return cast_number(name, data_type) if data_type == "int" else F.col(name)


def _reject_reason_and_detail(
    field_names: Collection[str], strict_year: bool
) -> tuple[Column, Column]:
    """Build the reject reason and detail expressions. Both are null for a valid row."""
    missing_fields = [
        F.when(F.isnull(name), name) for name in field_names if name != "year"
    ]
    if strict_year and "year" in field_names:
        missing_fields.append(
            F.when(F.isnull("year") & F.col(_HAS_ROW_COLUMNS[YEARS]), "year")
        )

    details = {"unreadable": F.col("_fault")}
    for path in _group_fields_by_table(field_names):
        if path in _MISSING_ROW_REASONS:
            details[_MISSING_ROW_REASONS[path]] = F.when(
                ~F.col(_HAS_ROW_COLUMNS[path]), f"{path} is absent or has no row"
            )
    details["missing_field"] = F.concat(
        F.lit("lacks "), empty_to_null(F.concat_ws(", ", *missing_fields))
    )

    reasons = [F.when(detail.isNotNull(), reason) for reason, detail in details.items()]
    return F.coalesce(*reasons), F.coalesce(*details.values())

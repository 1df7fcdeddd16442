"""Reading song files without a declared schema."""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.errors import SourceError
from trackframe.functions.text import decode_text
from trackframe.sources.containers import (
    CORRUPT_FILE_ERRORS,
    TABLES,
    ContainerReader,
    as_bytes,
    format_error,
)
from trackframe.sources.song_files import FILE_COLUMNS
from trackframe.sources.tasks import flat_map_files

MAX_WIDE_COLUMNS = 2_000

# NumPy's kinds of number. Every other kind is read as text.
_NUMBER_TYPES = {"b": "int", "i": "int", "u": "int", "f": "double"}


def _infer_field_types(table: np.ndarray) -> list[tuple[str, str]]:
    return [
        (name, _NUMBER_TYPES.get(table.dtype[name].kind, "string"))
        for name in table.dtype.names or ()
    ]


def discover_schema(files: DataFrame) -> DataFrame:
    """How many readable files have each ``dataset``, ``field`` and ``field_type``."""
    containers = ContainerReader()

    def read(stream: BinaryIO) -> list[tuple]:
        content = stream.read()
        try:
            with containers.open(content) as load:
                return [
                    (path, _infer_field_types(table))
                    for path in TABLES
                    if (table := load(path)) is not None
                ]
        except CORRUPT_FILE_ERRORS:
            return []

    layouts = flat_map_files(
        files, read, {"dataset": "string", "fields": "map<string, string>"}
    )
    fields = layouts.select("dataset", F.explode("fields").alias("field", "field_type"))
    return fields.groupBy(*fields.columns).agg(F.count("*").alias("file_count"))


def scan_table(files: DataFrame, dataset: str) -> DataFrame:
    """One row per file, with whatever fields the first row of ``dataset`` has.

    They come as three maps by field name: ``texts``, ``integers`` and ``reals``. ``reason`` is
    ``unreadable`` or ``no_rows`` for a file that gives none.
    """
    containers = ContainerReader()

    def read(stream: BinaryIO) -> Iterator[tuple]:
        content = stream.read()
        try:
            with containers.open(content) as load:
                table = load(dataset)
        except CORRUPT_FILE_ERRORS as fault:
            yield "unreadable", format_error(fault), None, None, None
            return
        if table is None or not len(table) or not table.dtype.names:
            yield "no_rows", f"{dataset} is absent or has no rows", None, None, None
            return
        convert = {"string": as_bytes, "int": int, "double": float}
        values = {kind: [] for kind in convert}
        for (name, kind), value in zip(_infer_field_types(table), table[0].item()):
            values[kind].append((name, convert[kind](value)))
        yield None, None, *values.values()

    layout = {
        "reason": "string",
        "detail": "string",
        "texts": "map<string, binary>",
        "integers": "map<string, bigint>",
        "reals": "map<string, double>",
    }
    scanned = flat_map_files(files, read, layout, keep=FILE_COLUMNS)
    return scanned.withColumn(
        "texts", F.transform_values("texts", lambda _, raw: decode_text(raw))
    )


def field_values(scanned: DataFrame) -> DataFrame:
    """The rows of :func:`scan_table` as one row per file and field, with a text or a number value."""
    no_text = F.lit(None).cast("string")
    no_number = F.lit(None).cast("double")

    def cell(text: Column, number: Column) -> Column:
        return F.struct(
            text.alias("text_value"), number.cast("double").alias("number_value")
        )

    cells = F.map_concat(
        F.transform_values("texts", lambda _, text: cell(text, no_number)),
        F.transform_values("integers", lambda _, number: cell(no_text, number)),
        F.transform_values("reals", lambda _, number: cell(no_text, number)),
    )
    exploded = scanned.select("source_file", F.explode(cells).alias("field", "cell"))
    return exploded.select("source_file", "field", "cell.*")


def to_wide_table(scanned: DataFrame, max_columns: int = MAX_WIDE_COLUMNS) -> DataFrame:
    """The rows of :func:`scan_table` with one column per field, in name order, null where a file lacks it.

    A field whose type differs between files takes the widest: bigint, then double, then string.
    """
    maps = {"integers": "bigint", "reals": "double", "texts": "string"}
    keys_by_width = F.posexplode(F.array(*map(F.map_keys, maps))).alias(
        "width", "fields"
    )
    widths = scanned.select(keys_by_width).select(
        "width", F.explode("fields").alias("field")
    )
    found = widths.groupBy("field").max("width").limit(max_columns + 1).collect()
    if len(found) > max_columns:
        raise SourceError(
            f"The files have over {max_columns} distinct fields; raise max_columns or use field_values"
        )

    kinds = list(maps.values())
    columns = [
        F.coalesce(
            *[F.col(name)[field].cast(kinds[width]) for name in list(maps)[: width + 1]]
        ).alias(field)
        for field, width in sorted(found)
    ]
    return scanned.select("source_file", *columns)

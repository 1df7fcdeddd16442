"""Read and write CSV with a header row, in the dialect used by spreadsheets and pandas.

Quotes are escaped by doubling, backslashes are literal, whitespace is preserved, quoted fields may
contain line breaks, and empty fields are null. Spark's defaults differ on all but the last.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.errors import SourceError
from trackframe.functions.numbers import nan_to_null
from trackframe.operators.numbering import with_row_index
from trackframe.operators.projections import select_columns
from trackframe.operators.ranking import Order
from trackframe.schemas import Fields, to_ddl, quote
from trackframe.sources import versions
from trackframe.sources.collection import is_packed, repartition_if_small
from trackframe.sources.csv_lines import read_file_lines
from trackframe.sources.trees import require_path

ROW_INDEX = "row_index"

_EXPORT_TABLE = "csv"
_DIALECT = {
    "quote": '"',
    "escape": '"',
    # With the default value (NUL), the parser drops a NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvExport:
    """The output directory and schema of a written CSV export."""

    spark: SparkSession
    folder: str
    fields: Fields

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.folder, self.fields)


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Fields | None = None,
    *,
    sep: str = ",",
    infer_types: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, a directory of CSV files, or the current export at a :func:`write_csv` target.

    ``fields`` are matched to the columns by position. If omitted, column names come from the header and
    all columns are strings unless ``infer_types`` is set. Disable ``multi_line`` if no field contains a
    line break, so that Spark can split large files across tasks.

    This uses Spark's CSV reader, which skips blank lines and assumes all files have the same header.
    Use :func:`read_csv_records` when record positions matter or the files come from an external source.
    """
    reader = spark.read.options(
        header=True, multiLine=multi_line, sep=sep, inferSchema=infer_types, **_DIALECT
    )
    if fields:
        reader = reader.schema(to_ddl(fields))
    return reader.csv(_resolve_export_path(spark, path))


def read_csv_records(
    spark: SparkSession,
    path: str,
    file_column: str,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read each data record as ``file_column``, a 1-based ``line_no`` and one string column per field.

    ``path`` is any path that :func:`read_csv` accepts, or a packed table with one ``line`` per row. See
    :func:`read_file_lines` for how ``file_column`` is derived for regular files. ``column_names`` defaults
    to the names in the header. Missing fields are null, extra fields are ignored, and blank lines count as
    records. Fields are matched by position, so mismatched headers raise ``SourceError``.
    """
    if is_packed(path):
        schema = {file_column: "bigint", "line_no": "bigint", "line": "string"}
        lines_df = spark.read.schema(to_ddl(schema)).parquet(require_path(spark, path))
        headers_df = lines_df.where(F.col("line_no") == 0)
        records_df = repartition_if_small(lines_df.where(F.col("line_no") > 0), path)
    else:
        headers_df, records_df = read_file_lines(
            spark, _resolve_export_path(spark, path), file_column
        )
    header = _resolve_common_header(headers_df, file_column)
    if not (column_names := column_names or header):
        return records_df.select(file_column, "line_no")
    return _parse_csv_lines(records_df, [file_column, "line_no"], column_names)


def _resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the export published at ``path``, or the path itself if there is none."""
    published = versions.current(spark, require_path(spark, path))
    return (
        published.folders(_EXPORT_TABLE)[0]
        if _EXPORT_TABLE in published
        else published.target
    )


def _parse_csv_lines(
    lines_df: DataFrame, keep: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Parse each ``line`` into the string columns ``column_names``, placed after the ``keep`` columns.

    ``from_csv`` ends a record at the noncharacter U+FFFF, and the remainder would leak into the next row.
    The rare lines that contain it are escaped with U+FFFE before parsing and unescaped afterwards.
    """
    flagged_df = lines_df.withColumn("_escaped", F.col("line").contains("\uffff"))
    escaped_line = F.expr(
        "if(_escaped, replace(replace(line, '\ufffe', '\ufffe-'), '\uffff', '\ufffe+'), line)"
    )
    parsed_struct = F.from_csv(
        escaped_line, to_ddl(dict.fromkeys(column_names, "string")), _DIALECT
    )
    unescape_template = "if(_escaped, replace(replace({0}, '\ufffe+', '\uffff'), '\ufffe-', '\ufffe'), {0}) AS {0}"
    # Use a generator (inline) so that Spark does not re-parse the line for every filter on a field.
    parsed_df = flagged_df.select(*keep, "_escaped", F.inline(F.array(parsed_struct)))
    return parsed_df.selectExpr(
        *map(quote, keep),
        *[unescape_template.format(quote(name)) for name in column_names],
    )


def _resolve_common_header(headers_df: DataFrame, file_column: str) -> list[str]:
    """Validate that all headers match and return the column names. Blank names become ``_c<index>``, as in Spark."""
    unquoted = F.replace("line", F.lit('"'))
    variants = (
        headers_df.groupBy(unquoted)
        .agg(F.min(file_column).alias("file"), F.min("line").alias("line"))
        .take(2)
    )
    if len(variants) > 1:
        raise SourceError(
            "The headers differ: "
            + " but ".join(f"'{row.file}' has {row.line}" for row in variants)
        )
    column_names = next(csv.reader([variants[0].line])) if variants else []
    return [name or f"_c{index}" for index, name in enumerate(column_names)]


def write_csv(
    df: DataFrame,
    target: str,
    *,
    order: Order = (),
    columns: Sequence[str] | None = None,
    single_file: bool = False,
) -> CsvExport:
    """Publish the selected ``columns`` as UTF-8 CSV, replacing any previous export at ``target``.

    Each part file has a header, and rows are sorted by ``order`` across the numbered part files.
    ``single_file`` writes all rows from a single partition, so use it only for small exports.
    """
    with versions.publish(df.sparkSession, target) as draft:
        return add_csv(draft, _EXPORT_TABLE, df, order, columns, single_file)


def add_csv(
    draft: versions.DraftVersion,
    table_name: str,
    df: DataFrame,
    order: Order = (),
    columns: Sequence[str] | None = None,
    single_file: bool = False,
) -> CsvExport:
    """Write a CSV table to a draft version, to be published with its other tables. See :func:`write_csv`."""
    if single_file:
        df = df.repartition(1)
    if order:
        df = df.sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    df = select_columns(df, columns or df.columns)
    df = df.withColumns(
        {
            field: nan_to_null(field)
            for field, data_type in df.dtypes
            if data_type == "double"
        }
    )
    output_dir = draft.new_folder(table_name, df.schema)
    df.write.options(header=True, emptyValue="", **_DIALECT).csv(output_dir)
    return CsvExport(
        df.sparkSession,
        output_dir,
        {field or ROW_INDEX: data_type for field, data_type in df.dtypes},
    )


def write_csv_indexed(
    df: DataFrame,
    target: str,
    order: Order,
    *,
    columns: Sequence[str] | None = None,
    single_file: bool = False,
) -> CsvExport:
    """Write CSV like :func:`write_csv`, prepending an unnamed 0-based row index that follows ``order``."""
    indexed_df = with_row_index(df, order, ROW_INDEX).withColumn("", F.col(ROW_INDEX))
    return write_csv(
        indexed_df,
        target,
        order=[ROW_INDEX] if single_file else (),
        columns=["", *(columns or df.columns)],
        single_file=single_file,
    )

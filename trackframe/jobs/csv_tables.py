"""Jobs with CSV input: combining the analysis and metadata exports, inferring types and cleaning indicators."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackframe.errors import SourceError
from trackframe.operators.numbering import with_row_index
from trackframe.operators.projections import (
    UNNAMED_INDEX,
    drop_index_column,
    union_by_name,
)
from trackframe.operators.ranking import Order
from trackframe.plans.csv_tables import (
    INDICATOR_COLUMNS,
    clean_indicators,
    infer_types,
    cast_columns,
)
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS, Fields
from trackframe.sources.collection import is_packed
from trackframe.sources.csv_files import (
    ROW_INDEX,
    CsvExport,
    read_csv_records,
    write_csv,
)
from trackframe.workspace import checkpoint, stage

log = logging.getLogger(__name__)

_EXPORT_POSITION_COLUMNS = ["export_id", "line_no"]


@dataclass(frozen=True)
class InferredTable:
    rows: DataFrame
    columns: DataFrame


@dataclass(frozen=True)
class CleanedIndicators:
    written: CsvExport
    input_rows: int
    input_columns: list[str]


def read_export(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read an indexed export as typed records, replacing its index with ``export_id`` and ``line_no``."""
    records = read_csv_records(spark, path, "export_id", [UNNAMED_INDEX, *fields])
    return cast_columns(drop_index_column(records), fields)


def _read_export_pair(
    spark: SparkSession, analysis_path: str, metadata_path: str
) -> list[DataFrame]:
    """Read both exports. If only one is packed, cast ``export_id`` to string so numeric ids can match file names."""
    exports = [
        read_export(spark, analysis_path, ANALYSIS_FIELDS),
        read_export(spark, metadata_path, METADATA_FIELDS),
    ]
    if is_packed(analysis_path) == is_packed(metadata_path):
        return exports
    return [
        df.withColumn("export_id", F.col("export_id").cast("string")) for df in exports
    ]


def _record_order(records: DataFrame) -> Order:
    """Return the sort keys: export, then line. Shorter names sort first, so file 9 precedes file 10."""
    has_string_id = dict(records.dtypes)["export_id"] == "string"
    return (
        [F.length("export_id"), *_EXPORT_POSITION_COLUMNS]
        if has_string_id
        else _EXPORT_POSITION_COLUMNS
    )


def merge_exports(
    spark: SparkSession,
    analysis_path: str,
    metadata_path: str,
    target: str,
    single_file: bool = False,
) -> CsvExport:
    """Join analysis and metadata records by position and write them as CSV, truncating to the shorter export.

    Directories and packed tables contain multiple exports, which are matched by file name or ``export_id``;
    unmatched exports are dropped. The records share no join key, so the result is correct only if both exports came
    from the same files in the same order. Rows include ``row_index`` and are sorted only with ``single_file``.
    """
    analysis, metadata = _read_export_pair(spark, analysis_path, metadata_path)
    merged = analysis.join(metadata, _EXPORT_POSITION_COLUMNS).withColumn(
        ROW_INDEX, F.col("line_no") - 1
    )
    position_columns = ["export_id", ROW_INDEX]
    merged = merged.select(*position_columns, *ANALYSIS_FIELDS, *METADATA_FIELDS)
    return write_csv(
        merged,
        target,
        order=position_columns if single_file else (),
        single_file=single_file,
    )


def stack_exports(
    spark: SparkSession, analysis_path: str, metadata_path: str
) -> DataFrame:
    """Union the analysis and metadata records, in that order, and add a contiguous zero-based row index."""
    exports = _read_export_pair(spark, analysis_path, metadata_path)
    combined = union_by_name(
        *[df.withColumn("side", F.lit(side)) for side, df in enumerate(exports)]
    )
    indexed = with_row_index(combined, ["side", *_record_order(combined)], ROW_INDEX)
    return indexed.select(ROW_INDEX, *ANALYSIS_FIELDS, *METADATA_FIELDS)


def read_inferred(spark: SparkSession, path: str) -> InferredTable:
    """Read an export, taking column names from the header and inferring types from all values."""
    records = drop_index_column(read_csv_records(spark, path, "export_id"))
    column_types = checkpoint(
        infer_types(records, records.columns[len(_EXPORT_POSITION_COLUMNS) :])
    )
    fields = dict(column_types.select("column_name", "inferred_type").collect())
    return InferredTable(cast_columns(records, fields), column_types)


def read_indicators(
    spark: SparkSession, path: str, columns: Mapping[str, str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Read indicator files as string columns, adding ``file_id`` and ``line_no``."""
    records = read_csv_records(spark, path, "file_id")
    if missing_columns := [name for name in columns if name not in records.columns]:
        if not records.isEmpty():
            raise SourceError(f"The header of {path} lacks {missing_columns}")
        records = records.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
    return records


def clean_indicator_csv(
    spark: SparkSession,
    path: str,
    target: str,
    columns: Mapping[str, str] = INDICATOR_COLUMNS,
    single_file: bool = False,
) -> CleanedIndicators:
    """Select and rename ``columns``, drop incomplete rows and units rows, and write the result as CSV."""
    records = read_indicators(spark, path, columns)
    observation = Observation()
    cleaned = clean_indicators(
        records.observe(observation, F.count("*").alias("rows")),
        columns,
        keep=["file_id"],
    )
    # Spark loses metrics observed upstream of an empty shuffle, so stage the data before writing a single file.
    export = write_csv(
        stage(cleaned) if single_file else cleaned, target, single_file=single_file
    )
    input_rows = observation.get["rows"]
    input_columns = records.drop("file_id", "line_no").columns
    log.info(
        "Read %d rows of %d text columns: %s",
        input_rows,
        len(input_columns),
        input_columns,
    )
    return CleanedIndicators(export, input_rows, input_columns)

"""Helpers for processing text with Arrow inside Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackframe.functions.columns import ColumnOrName, column

WORD = r"[^\x20\x09-\x0D]+"
# Text processing needs many times the input size in memory, so Spark's batches are split to fit this limit.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Iterable]


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text), F.lit(""))).alias("text")


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``func`` as an Arrow UDF. It must map non-null strings or binaries to one result per input value."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _batch_slices(batch):
                yield func(batch[batch_slice])

    return process_batches


def flat_map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over batches of rows, whose ``text`` must be non-null. Columns that ``func`` omits are null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _batch_slices(batch["text"]):
                for cols in func(batch[batch_slice]):
                    num_rows = len(next(iter(cols.values())))
                    yield pa.record_batch(
                        [cols.get(f.name, pa.nulls(num_rows, f.type)) for f in fields],
                        schema=fields,
                    )

    return rows.mapInArrow(process_batches, schema)


def _batch_slices(values: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(values).to_numpy(), BATCH_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), values)


def split_words(texts: pa.Array) -> pa.LargeListArray:
    """Split each text on ASCII whitespace, equivalent to finding all matches of ``WORD``."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    text_idx = tokens.value_parent_indices().to_numpy()
    return as_lists(
        tokens.values.filter(is_nonempty),
        np.bincount(text_idx[is_nonempty], minlength=len(texts)),
    )

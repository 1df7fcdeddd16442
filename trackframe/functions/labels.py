"""Display labels for codes and missing values in reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions.columns import ColumnOrName, column
from trackframe.functions.numbers import SECONDS_PER_MINUTE

# The twelve pitch classes and two modes, indexed by their zero-based codes.
KEY_NAMES = (
    "C",
    "C#/Db",
    "D",
    "D#/Eb",
    "E",
    "F",
    "F#/Gb",
    "G",
    "G#/Ab",
    "A",
    "A#/Bb",
    "B",
)
MODE_NAMES = ("Minor", "Major")
UNKNOWN_CODE = "Unknown"

# Default label for nulls in each text column.
DEFAULT_TEXT = {
    "title": "Untitled",
    "artist_name": "Unknown artist",
    "release": "Unknown release",
    "artist_location": "Unknown location",
}


def fill_default(col_name: str, label: str | None = None) -> Column:
    """Replace nulls in the column with ``label``, which defaults to the column's ``DEFAULT_TEXT`` entry."""
    return F.coalesce(
        column(col_name), F.lit(DEFAULT_TEXT[col_name] if label is None else label)
    )


def code_label(
    code: ColumnOrName, labels: Mapping[int, str], default: str = UNKNOWN_CODE
) -> Column:
    """Map each code to its label, using ``default`` for null and unmapped codes."""
    lookup = F.create_map(*[F.lit(part) for entry in labels.items() for part in entry])
    return F.coalesce(F.try_element_at(lookup, column(code)), F.lit(default))


def key_label(key: ColumnOrName) -> Column:
    return code_label(key, dict(enumerate(KEY_NAMES)))


def mode_label(mode: ColumnOrName) -> Column:
    return code_label(mode, dict(enumerate(MODE_NAMES)))


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column value is null."""
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ]
    )


def time_signature_label(beats: ColumnOrName) -> Column:
    """Format beats per bar as a time signature, e.g. 3 as ``3/4``."""
    return _concat_parts(column(beats), "/4")


def tempo_band_label(start: ColumnOrName, width: int = 20) -> Column:
    """Format a tempo band from its lower bound, e.g. 120 as ``120-139 BPM``."""
    lower_bound = column(start).cast("bigint")
    return _concat_parts(lower_bound, "-", lower_bound + (width - 1), " BPM")


def duration_band_label(start: ColumnOrName, width: int = SECONDS_PER_MINUTE) -> Column:
    """Format a duration band in seconds as the enclosing range of whole minutes, e.g. 180 as ``3-4 min``."""
    lower_bound = column(start).cast("bigint")
    low = F.floor(lower_bound / SECONDS_PER_MINUTE)
    high = F.ceil((lower_bound + width) / SECONDS_PER_MINUTE)
    return _concat_parts(low, "-", high, " min")

"""Decoding, cleaning and searching text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions.columns import ColumnOrName, column

# Unicode White_Space characters plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Java regex flags for case-insensitive matching across all of Unicode, not just ASCII.
IGNORE_CASE = "(?iu)"


def decode_text(raw: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(column(raw).cast("string"))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(column(text), F.lit(""))


def strip_text(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only the space character."""
    return F.btrim(column(text), F.lit(WHITESPACE))


def clean_text(text: ColumnOrName) -> Column:
    """Remove NUL characters, then strip surrounding whitespace. Return null if the result is empty."""
    text = column(text)
    # Fast path: stripping is slow, and most text starts and ends with a visible ASCII character.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_clean = (
        text.between("!", "~") & last_byte.between(b"!", b"~") & ~text.contains("\0")
    )
    return F.when(is_clean, text).when(
        text != "", empty_to_null(strip_text(F.replace(text, F.lit("\0"))))
    )


def search_pattern(term: ColumnOrName) -> Column:
    """Build a case-insensitive regex from a user's search term. Return null if the term is blank."""
    return F.concat(F.lit(IGNORE_CASE), empty_to_null(strip_text(term)))


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Check whether ``rlike`` would accept the pattern. Null means no search filter and is valid."""
    pattern = column(pattern)
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return pattern.isNull() | compiled.isNotNull()


def sample_titles(titles: ColumnOrName, count: int = 5) -> Column:
    """Return an array's first ``count`` distinct titles in code point order as a comma-separated string."""
    first_titles = F.slice(
        F.sort_array(F.array_distinct(F.array_compact(column(titles)))), 1, count
    )
    return F.concat_ws(", ", first_titles)

"""Numeric null handling, parsing, rounding and binning. These functions never raise on invalid data in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.functions.columns import ColumnOrName, column

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Capture groups: sign, integer part, fraction and exponent.
DECIMAL_PATTERN = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
INFINITY_PATTERN = r"\A[+-]?(?i:inf|infinity)\z"

SECONDS_PER_MINUTE = 60
SECONDS_PER_DAY = 86_400


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving zeros and infinities unchanged."""
    return F.nanvl(column(value), F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    value = column(value)
    return F.when(is_finite(value), value)


def positive_or_null(value: ColumnOrName) -> Column:
    value = column(value)
    return F.when(value > 0, value)


def clean_year(year: ColumnOrName) -> Column:
    """Replace non-positive years with null. Song files use them to mark an unknown year."""
    return positive_or_null(year)


def cast_number(value: ColumnOrName, kind: str) -> Column:
    """Cast between numeric types. Integer casts truncate towards zero; NaN and out-of-range values become null."""
    return nan_to_null(value).try_cast(kind)


def parse_number(text: ColumnOrName, kind: str = "double") -> Column:
    """Parse a decimal string, ignoring surrounding spaces. Return null for anything else, including ``NaN``.

    For integer types, the fraction is truncated in the string, since casting via another numeric type would round.
    """
    trimmed = F.trim(column(text))
    number = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    if kind == "double":
        return number
    sign, integer, fraction, exponent = (
        F.regexp_extract(trimmed, DECIMAL_PATTERN, group) for group in range(1, 5)
    )
    point_position = F.length(integer) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    digits = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(integer, fraction), point_position, "0")
    )
    magnitude = F.abs(number)
    return F.when(magnitude < 1, "0").when(magnitude < 1e19, digits).try_cast(kind)


def parse_year(text: ColumnOrName) -> Column:
    return parse_number(text, "int")


def round_to(value: ColumnOrName, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling and rounding half to even, matching NumPy and pandas."""
    scale = 10.0**decimals
    return F.rint(column(value) * scale) / scale


def to_minutes(seconds: ColumnOrName) -> Column:
    """Convert seconds to minutes with two decimals. Seconds are first rounded to one decimal, as displayed."""
    return round_to(round_to(seconds, 1) / SECONDS_PER_MINUTE, 2)


def band_start(value: ColumnOrName, width: int) -> Column:
    """Round down to a multiple of ``width``. Return null outside the int range."""
    value = column(value)
    return F.when(
        F.abs(value.cast("double")) < 2.0**31, F.floor(value / width) * width
    ).try_cast("int")


def decade(year: ColumnOrName) -> Column:
    return band_start(year, 10)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column(instant)) / SECONDS_PER_DAY).cast("int")
    )


def unit_hash(key: ColumnOrName, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), column(key)), 11) / 2.0**53

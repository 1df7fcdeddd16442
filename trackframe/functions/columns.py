"""Helpers for building column expressions from dynamic column names and values."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackframe.schemas import quote

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """A column by its literal name, such as ``Population (GB+NI)``, or the expression itself."""
    return F.col(quote(value)) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning a true literal if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning a false literal if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array from a single JSON literal to keep the plan small regardless of the number of values."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")

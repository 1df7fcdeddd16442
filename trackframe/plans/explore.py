"""Catalog filters and reports on the filtered view.

Filters apply to the catalog's display values: a score of 0.4996 passes a minimum of 0.5, and a search
for "unknown" matches songs without an artist. Song rankings accept ``by`` columns to rank several views at once.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.errors import InvalidSearchError
from trackframe.functions.columns import all_of
from trackframe.functions.numbers import unit_hash
from trackframe.functions.text import IGNORE_CASE, is_valid_pattern
from trackframe.operators.filters import filter_not_null
from trackframe.operators.ranking import top_k
from trackframe.plans.catalog import CATALOG_COLUMNS, catalog_order
from trackframe.plans.rankings import rank_artists
from trackframe.schemas import MEAN_SCORE, SCORE

PROBE_FRACTION = 0.01

PAGE_COLUMNS = (
    "title",
    "artist_name",
    "release",
    "artist_location",
    "year",
    SCORE,
    "tempo",
    "duration_minutes",
    "loudness",
    "key_label",
    "mode_label",
    "time_signature",
)


def matches_artist_or_title(pattern: Column) -> Column:
    """Check whether a regular expression matches anywhere in the artist name or title."""
    return F.rlike("artist_name", pattern) | F.rlike("title", pattern)


@dataclass(frozen=True)
class CatalogFilter:
    """A user's filter settings. The defaults match every song that has a year.

    Year bounds are inclusive. A ``min_score`` of 0 disables the score filter, keeping unscored songs.
    ``search_term`` is a Java regular expression, or a literal if ``regex`` is false. Matching is
    case-insensitive, and a blank term disables the search.
    """

    year_from: int | None = None
    year_to: int | None = None
    min_score: float | None = None
    search_term: str | None = None
    regex: bool = True
    keep_undated: bool = False

    @property
    def pattern(self) -> str | None:
        term = (self.search_term or "").strip()
        return IGNORE_CASE + (term if self.regex else re.escape(term)) if term else None

    def condition(self) -> Column:
        """Build the filter predicate. The regex comes last so the other checks can short-circuit it."""
        year = F.col("year")
        bounds = [year >= self.year_from] if self.year_from is not None else []
        bounds += [year <= self.year_to] if self.year_to is not None else []
        if self.keep_undated:
            predicates = [year.isNull() | all_of(bounds)]
        else:
            predicates = bounds or [year.isNotNull()]
        if (self.min_score or 0) > 0:
            predicates.append(F.col(SCORE) >= self.min_score)
        if self.pattern:
            predicates.append(matches_artist_or_title(F.lit(self.pattern)))
        return all_of(predicates)


def has_years(catalog: DataFrame) -> bool:
    """Check whether any song has a year.

    One match is enough, so a sample of ids is checked before the full catalog. Spark pushes the id
    filter below any pending deduplication, so the sample check shuffles very little data.
    """
    dated = filter_not_null(catalog, "year")
    return not (
        dated.filter(unit_hash("song_id", 0) < PROBE_FRACTION).isEmpty()
        and dated.isEmpty()
    )


def explore(catalog: DataFrame, settings: CatalogFilter) -> DataFrame:
    """Return a view of the catalog filtered by ``settings``.

    Undated songs are kept if no year range is set and no song in the catalog has a year.
    """
    if settings.pattern:
        pattern_check = catalog.sparkSession.range(0, 1, numPartitions=1).filter(
            is_valid_pattern(F.lit(settings.pattern))
        )
        if pattern_check.isEmpty():
            raise InvalidSearchError(
                f"Not a valid regular expression: {settings.search_term!r}"
            )
    if (
        settings.year_from is None
        and settings.year_to is None
        and not settings.keep_undated
    ):
        settings = replace(settings, keep_undated=not has_years(catalog))
    return catalog.filter(settings.condition())


def search(catalog: DataFrame, term: str | None, regex: bool = True) -> DataFrame:
    """Return songs whose artist name or title matches ``term``, including undated songs."""
    return explore(
        catalog, CatalogFilter(search_term=term, regex=regex, keep_undated=True)
    )


def default_view(catalog: DataFrame) -> DataFrame:
    """Return the initial view: the catalog filtered to its full year range, with the bounds added as columns."""
    min_year, max_year = catalog.agg(F.min("year"), F.max("year")).first()
    view = catalog.filter(
        CatalogFilter(min_year, max_year, keep_undated=min_year is None).condition()
    )
    range_columns = {
        "range_from": F.lit(min_year).cast("int"),
        "range_to": F.lit(max_year).cast("int"),
    }
    return view.select(*CATALOG_COLUMNS).withColumns(range_columns)


def view_metrics(view: DataFrame) -> DataFrame:
    """Compute the view's song count, distinct artist name count and mean display score."""
    return view.agg(
        F.count("*").alias("visible_songs"),
        F.count_distinct("artist_name").alias("visible_artists"),
        F.avg(SCORE).alias(MEAN_SCORE),
    )


def popularity_order() -> list[Column]:
    """Return the sort keys: display score descending, then display artist name, then catalog order."""
    return [F.desc(SCORE), F.asc("artist_name"), *catalog_order()]


def view_top_songs(view: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most popular songs in the view."""
    ranked = top_k(filter_not_null(view, SCORE), popularity_order(), k, by)
    return ranked.select(
        *by,
        "rank",
        "title",
        "artist_name",
        "release",
        "year",
        SCORE,
        "tempo",
        "duration",
    )


def view_top_artists(view: DataFrame, k: int = 20, stored: bool = False) -> DataFrame:
    """Return the view's top ``k`` artists by peak score. Track counts exclude songs without an id."""
    return rank_artists(view, F.isnotnull("song_id"), k, stored)


def view_page(view: DataFrame, size: int = 250, by: Sequence[str] = ()) -> DataFrame:
    """Return the view's first ``size`` songs in catalog order."""
    return top_k(view, catalog_order(), size, by).select(*by, "rank", *PAGE_COLUMNS)

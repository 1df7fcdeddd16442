"""Export jobs for catalog views and song file extracts. Each export replaces the previous one at its target."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackframe.jobs.extracts import Extract, extract
from trackframe.jobs.ingest import read_songs
from trackframe.plans.catalog import catalog, catalog_order
from trackframe.plans.explore import (
    CatalogFilter,
    explore,
    view_metrics,
    view_page,
    view_top_artists,
    view_top_songs,
)
from trackframe.plans.trends import peak_per_year
from trackframe.schemas import SCORE, Fields
from trackframe.session import run_concurrently
from trackframe.sources.csv_files import (
    CsvExport,
    add_csv,
    write_csv,
    write_csv_indexed,
)
from trackframe.sources.trees import THREE_LEVEL_GLOB
from trackframe.sources.versions import Version, publish
from trackframe.workspace import stage

CATALOG_EXPORT_COLUMNS = (
    "song_id",
    "title",
    "artist_name",
    "release",
    "artist_location",
    "year",
    SCORE,
    "tempo",
    "duration",
    "loudness",
    "key_label",
    "mode_label",
    "time_signature",
)

VIEW_RESULTS = {
    "explore_metrics": view_metrics,
    "explore_top_songs": view_top_songs,
    "explore_top_artists": partial(view_top_artists, stored=True),
    "explore_yearly_peak": peak_per_year,
    "explore_page": view_page,
}
CATALOG_CSV = "catalog_csv"
ARTISTS_CSV = "artists_csv"


@dataclass(frozen=True)
class ExtractExport:
    written: CsvExport
    source: Extract


def export_catalog(
    songs: DataFrame, target: str, filters: CatalogFilter, single_file: bool = False
) -> CsvExport:
    """Export the songs matching ``filters`` as CSV, in catalog order."""
    view = explore(catalog(songs), filters)
    return write_csv(
        view,
        target,
        order=catalog_order(),
        columns=CATALOG_EXPORT_COLUMNS,
        single_file=single_file,
    )


def export_artists(
    songs: DataFrame, target: str, filters: CatalogFilter, k: int = 20
) -> CsvExport:
    """Export the filtered view's top ``k`` artists as a single CSV file in rank order, omitting the rank column."""
    ranking = view_top_artists(explore(catalog(songs), filters), k)
    return write_csv(
        ranking, target, order=["rank"], columns=ranking.columns[1:], single_file=True
    )


def publish_view(
    spark: SparkSession, songs_path: str, target: str, filters: CatalogFilter
) -> Version:
    """Filter the song table at ``songs_path`` once and publish all of the view's results together.

    The version contains the ``VIEW_RESULTS`` tables, plus the ``CATALOG_CSV`` and ``ARTISTS_CSV`` directories
    with the same output as :func:`export_catalog` and :func:`export_artists`.
    """
    view = stage(explore(catalog(read_songs(spark, songs_path)), filters))
    with publish(spark, target) as draft:
        run_concurrently(
            spark,
            lambda name: draft.replace(name, VIEW_RESULTS[name](view)),
            VIEW_RESULTS,
        )
        ranking = draft.read("explore_top_artists")
        add_csv(draft, CATALOG_CSV, view, catalog_order(), CATALOG_EXPORT_COLUMNS)
        add_csv(
            draft, ARTISTS_CSV, ranking, ["rank"], ranking.columns[1:], single_file=True
        )
    return draft


def export_extract(
    spark: SparkSession,
    root: str,
    fields: Fields,
    target: str,
    pattern: str = THREE_LEVEL_GLOB,
    single_file: bool = False,
) -> ExtractExport:
    """Export ``fields`` from every song file that has them, with a leading row index ordered by file path."""
    source = extract(spark, root, fields, pattern)
    export = write_csv_indexed(
        source.rows,
        target,
        ["source_file"],
        columns=list(fields),
        single_file=single_file,
    )
    return ExtractExport(export, source)

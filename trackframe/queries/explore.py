"""Queries that filter, search and export the display catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.jobs import exports, ingest
from trackframe.operators.projections import union_by_name
from trackframe.plans import explore, requests
from trackframe.plans.catalog import catalog
from trackframe.plans.csv_tables import cast_columns
from trackframe.plans.explore import CatalogFilter
from trackframe.queries.inputs import songs
from trackframe.schemas import MEAN_SCORE, PEAK_SCORE, POPULARITY_THRESHOLD, SCORE
from trackframe.sources.collection import read_table
from trackframe.sources.csv_files import read_csv_records
from trackframe.workspace import generate_temp_path

POPULAR_MODERN_SONGS = CatalogFilter(
    year_from=1970, year_to=2009, min_score=POPULARITY_THRESHOLD
)
EXAMPLE_TERM = " café|ночь|unknown|^intro$ "
EXAMPLE_VIEW = CatalogFilter(
    year_from=1980, year_to=2009, min_score=0.25, search_term=" love|night|the|unknown "
)

_VIEW_COLUMNS = (
    *("result", "rank", "year"),
    *("title", "artist_name", "release", "artist_location", SCORE),
    *(
        "tempo",
        "duration",
        "duration_minutes",
        "loudness",
        "key_label",
        "mode_label",
        "time_signature",
    ),
    *(PEAK_SCORE, "track_count", "sample_titles"),
    *("visible_songs", "visible_artists", MEAN_SCORE),
)


def _load_catalog_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return catalog(songs(spark, data_dir)), read_table(
        spark, data_dir, "explore_requests"
    )


def explore_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default catalog view, with the year range derived from the data."""
    return explore.default_view(catalog(songs(spark, data_dir)))


def catalog_search(
    spark: SparkSession, data_dir: str, term: str = EXAMPLE_TERM
) -> DataFrame:
    """Return songs whose artist name or title matches a case-insensitive regular expression."""
    matches = explore.search(catalog(songs(spark, data_dir)), term)
    return matches.select("song_id", "title", "artist_name", "year", SCORE)


def explore_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count, artist count and mean score of the songs matching each request."""
    return requests.request_metrics(*_load_catalog_and_requests(spark, data_dir))


def explore_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular songs matching each request."""
    return requests.request_top_songs(*_load_catalog_and_requests(spark, data_dir))


def explore_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists by peak score among the songs matching each request."""
    return requests.request_top_artists(*_load_catalog_and_requests(spark, data_dir))


def explore_yearly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum score per year among the songs matching each request."""
    return requests.request_yearly_peaks(*_load_catalog_and_requests(spark, data_dir))


def explore_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of 250 songs matching each request."""
    return requests.request_pages(*_load_catalog_and_requests(spark, data_dir))


def explore_catalog_export(
    spark: SparkSession, data_dir: str, settings: CatalogFilter = POPULAR_MODERN_SONGS
) -> DataFrame:
    """Export all songs in a view to CSV and read them back."""
    return exports.export_catalog(
        songs(spark, data_dir), generate_temp_path(spark, "catalog"), settings
    ).read()


def explore_artists_export(
    spark: SparkSession, data_dir: str, settings: CatalogFilter = POPULAR_MODERN_SONGS
) -> DataFrame:
    """Export a view's top 20 artists to CSV and read them back, using row position as the rank."""
    csv_export = exports.export_artists(
        songs(spark, data_dir), generate_temp_path(spark, "artists"), settings
    )
    records = read_csv_records(
        spark, csv_export.folder, "file", list(csv_export.fields)
    )
    return cast_columns(records, csv_export.fields).select(
        F.col("line_no").cast("int").alias("rank"), *csv_export.fields
    )


def explore_view_build(
    spark: SparkSession, data_dir: str, settings: CatalogFilter = EXAMPLE_VIEW
) -> DataFrame:
    """Publish a filtered view of the stored song table and union its five result tables."""
    songs_version = ingest.store_songs(
        songs(spark, data_dir), generate_temp_path(spark, "songs")
    )
    view_version = exports.publish_view(
        spark, songs_version.target, generate_temp_path(spark, "view"), settings
    )
    results = [
        view_version.read(name).withColumn("result", F.lit(name))
        for name in exports.VIEW_RESULTS
    ]
    return union_by_name(*results).select(*_VIEW_COLUMNS)

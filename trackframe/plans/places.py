"""Geographic aggregation of songs by artist location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import all_of
from trackframe.operators.filters import filter_not_null
from trackframe.operators.joins import null_safe_join
from trackframe.operators.ranking import first_per_key
from trackframe.plans.songs import clean_records, dedup_songs
from trackframe.schemas import MEAN_SCORE, SCORE
from trackframe.workspace import stage

# Maps each grid cell coordinate to its source column and that column's maximum valid absolute value.
_AXES = {
    "cell_latitude": ("artist_latitude", 90),
    "cell_longitude": ("artist_longitude", 180),
}
_CELL_COLUMNS = list(_AXES)


def location_map(records: DataFrame) -> DataFrame:
    """Compute song and artist counts, mean score and the most frequent location per one-degree grid cell.

    Songs without valid coordinates are grouped under a null cell, so the song counts sum to the total.
    """
    songs = dedup_songs(
        clean_records(records, keep=[source for source, _ in _AXES.values()])
    )
    has_valid_coords = all_of(
        F.col(source).between(-limit, limit) for source, limit in _AXES.values()
    )
    cell_coords = [
        F.when(has_valid_coords, F.floor(source).cast("int")).alias(name)
        for name, (source, _) in _AXES.items()
    ]
    binned_songs = stage(
        songs.select(*cell_coords, "artist_location", "artist_id", SCORE)
    )

    cell_stats = binned_songs.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("song_count"),
        F.count_distinct("artist_id").alias("artist_count"),
        F.avg(SCORE).alias(MEAN_SCORE),
    )
    location_counts = (
        filter_not_null(binned_songs, "artist_location")
        .groupBy(*_CELL_COLUMNS, "artist_location")
        .count()
    )
    top_locations = first_per_key(
        location_counts, _CELL_COLUMNS, [F.desc("count"), "artist_location"]
    ).drop("count")
    joined = null_safe_join(cell_stats, top_locations, _CELL_COLUMNS, "left")
    return joined.select(
        *_CELL_COLUMNS, "artist_location", "song_count", "artist_count", MEAN_SCORE
    )

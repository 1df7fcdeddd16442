"""Entity resolution for artists, releases and duplicate song files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import finite_or_null, positive_or_null
from trackframe.operators.components import components_by_shared_key
from trackframe.operators.filters import filter_not_null
from trackframe.operators.joins import lookup_join
from trackframe.schemas import PEAK_SCORE, POPULARITY_THRESHOLD, SCORE
from trackframe.workspace import checkpoint


def artist_table(songs: DataFrame) -> DataFrame:
    """Return one row per artist id, with its most frequent name and location, song counts, peak score and active years.

    Songs are aggregated by name and by location in a single pass to avoid a join.
    """
    attribute_columns = ["artist_name", "artist_location"]
    grouped = filter_not_null(songs, "artist_id").groupBy(
        "artist_id", *attribute_columns
    )
    agg_funcs = {
        "songs": F.sum,
        "popular": F.sum,
        "peak": F.max,
        "first_year": F.min,
        "last_year": F.max,
    }
    attribute_stats = (
        grouped.agg(
            F.count("*").alias("songs"),
            F.count_if(F.col(SCORE) >= POPULARITY_THRESHOLD).alias("popular"),
            F.max(SCORE).alias("peak"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .unpivot(["artist_id", *agg_funcs], attribute_columns, "field", "value")
        .groupBy("artist_id", "field", "value")
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
    )

    def select_for_field(field: str, column_name: str) -> Column:
        return F.when(F.col("field") == field, F.col(column_name))

    def get_most_frequent(field: str) -> Column:
        sort_key = F.when(
            select_for_field(field, "value").isNotNull(),
            F.struct((-F.col("songs")).alias("order"), "value"),
        )
        return F.min(sort_key)["value"].alias(field)

    return attribute_stats.groupBy("artist_id").agg(
        get_most_frequent("artist_name"),
        get_most_frequent("artist_location"),
        F.count(select_for_field("artist_name", "value")).alias("name_count"),
        F.sum(select_for_field("artist_name", "songs")).alias("song_count"),
        F.sum(select_for_field("artist_name", "popular")).alias("popular_song_count"),
        F.max("peak").alias(PEAK_SCORE),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def release_table(songs: DataFrame) -> DataFrame:
    """Return one row per artist id and release, with its song count, duration in seconds, years and top title.

    The key includes the artist id because many artists share release names such as "Greatest Hits".
    """
    sort_key = F.when(
        F.isnotnull(SCORE), F.struct((-F.col(SCORE)).alias("order"), "source_file")
    )
    releases = filter_not_null(songs, "artist_id", "release").groupBy(
        "artist_id", "release"
    )
    return releases.agg(
        F.count("*").alias("song_count"),
        F.sum(positive_or_null(finite_or_null("duration"))).alias("total_duration"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(SCORE).alias(PEAK_SCORE),
        F.min_by("title", sort_key).alias("top_title"),
    )


def artist_identity_groups(songs: DataFrame) -> DataFrame:
    """Group artist ids into connected components by shared name. Each group is identified by its smallest id."""
    name_counts = checkpoint(
        filter_not_null(songs, "artist_id").groupBy("artist_id", "artist_name").count()
    )
    components = components_by_shared_key(
        filter_not_null(name_counts, "artist_name"), "artist_id", ["artist_name"]
    )
    component_or_artist_id = F.coalesce("component", "artist_id")
    memberships = checkpoint(
        lookup_join(name_counts, components, ["artist_id"]).withColumn(
            "component", component_or_artist_id
        )
    )

    groups = memberships.groupBy("component").agg(
        F.min("artist_id").alias("group_id"),
        F.count_distinct("artist_id").alias("id_count"),
        F.count_distinct("artist_name").alias("name_count"),
        F.sum("count").alias("song_count"),
    )
    return lookup_join(
        memberships.select("artist_id", "component").distinct(), groups, ["component"]
    ).drop("component")


def duplicate_song_groups(cleaned_records: DataFrame) -> DataFrame:
    """Group cleaned records into connected components by shared song id, or by shared artist id and title.

    Each group is identified by its smallest path. Null keys never match, and unmatched records form singleton groups.
    """
    # Cleaned titles are never empty, so a (song_id, "") key cannot collide with an (artist_id, title) key.
    keys = F.stack(F.lit(2), "song_id", F.lit(""), "artist_id", "title").alias(
        "id", "title"
    )
    file_keys = filter_not_null(
        cleaned_records.select("source_file", keys), "id", "title"
    )
    components = components_by_shared_key(file_keys, "source_file", ["id", "title"])

    groups = components.groupBy("component").agg(
        F.min("source_file").alias("first"), F.count("*").alias("size")
    )
    memberships = lookup_join(components, groups, ["component"])
    return (
        cleaned_records.select("source_file")
        .join(memberships, "source_file", "left")
        .select(
            "source_file",
            F.coalesce("first", "source_file").alias("group_file"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )

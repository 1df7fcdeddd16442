"""Evaluate a table of user filter requests without duplicating songs per request.

Requests with identical filter settings are deduplicated and evaluated once. Settings are processed in
fixed-size batches and inlined as plan literals, so each search term is compiled once per task. A song's
``audience`` is a bitmask with one bit set for each setting it matches. Songs are aggregated by audience,
and only those results are exploded per setting.

Songs with a null year match no request, unless no song has a year. A request whose search term is
not a valid regular expression matches no songs.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from trackframe.functions.columns import array_literal
from trackframe.functions.numbers import nan_to_null
from trackframe.functions.text import is_valid_pattern, search_pattern
from trackframe.operators.filters import filter_not_null
from trackframe.operators.joins import lookup_join_small
from trackframe.operators.ranking import collect_sample, collect_smallest_values, top_k
from trackframe.plans import explore, trends
from trackframe.plans.catalog import EXACT_SCORE, catalog_order
from trackframe.plans.rankings import SAMPLE_TITLES, artist_order
from trackframe.schemas import MEAN_SCORE, PEAK_SCORE, SCORE
from trackframe.workspace import stage, stage_all

# One setting per bit of a 64-bit integer, excluding the sign bit.
SETTINGS_PER_PASS = 63

_FILTERED_COLUMNS = ("year", SCORE, "artist_name", "title")
_AUDIENCE_KEYS = ["audience"]
_SETTING_KEYS = ["bit"]


def request_metrics(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return view metrics and a ``valid`` flag for every request, including those with no matches."""

    def compute_metrics(songs: DataFrame) -> DataFrame:
        # An artist's audience is the bitwise OR of their songs' audiences, so one scan gives song and artist totals.
        grouped = songs.groupingSets(
            [["audience"], ["artist_name"]], "audience", "artist_name"
        )
        totals = grouped.agg(
            F.bit_or("audience"), F.count("*"), F.count(SCORE), F.sum(SCORE)
        )
        totals = totals.toDF(
            "song_audience", "artist_name", "audience", "songs", "scored", "score_sum"
        )
        song_count, scored_count, score_sum = (
            F.sum(F.when(F.isnotnull("song_audience"), F.col(name)))
            for name in ("songs", "scored", "score_sum")
        )
        artist_count = F.count("artist_name").alias("visible_artists")
        mean_score = F.try_divide(score_sum, scored_count).alias(MEAN_SCORE)
        return (
            _explode_audience_bits(totals)
            .groupBy("bit")
            .agg(song_count.alias("visible_songs"), artist_count, mean_score)
        )

    request_validity = requests.select(
        "request_id", _has_valid_search_term().alias("valid")
    )
    metrics = _evaluate_requests(catalog, requests, compute_metrics)
    return request_validity.join(metrics, "request_id", "left").fillna(
        0, ["visible_songs", "visible_artists"]
    )


def request_yearly_peaks(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the highest score per year among each request's matching songs."""

    def compute_yearly_peaks(songs: DataFrame) -> DataFrame:
        peaks = trends.peak_per_year(songs, _AUDIENCE_KEYS).withColumnRenamed(
            PEAK_SCORE, SCORE
        )
        return trends.peak_per_year(_explode_audience_bits(peaks), _SETTING_KEYS)

    return _evaluate_requests(catalog, requests, compute_yearly_peaks)


def request_top_artists(
    catalog: DataFrame, requests: DataFrame, k: int = 20
) -> DataFrame:
    """Return each request's top ``k`` artists by peak score. Titles are collected only for those artists."""
    audience_artist_keys = ["audience", "artist_name"]
    setting_artist_keys = ["bit", "artist_name"]

    def aggregate_artist_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.max(PEAK_SCORE).alias(PEAK_SCORE),
            F.sum("track_count").alias("track_count"),
        )

    def compute_top_artists(songs: DataFrame) -> DataFrame:
        scored_songs = filter_not_null(songs, SCORE)
        song_stats = scored_songs.withColumns(
            {
                PEAK_SCORE: F.col(SCORE),
                "track_count": F.isnotnull("song_id").cast("int"),
            }
        )
        artist_stats = aggregate_artist_stats(
            _explode_audience_bits(
                aggregate_artist_stats(song_stats, audience_artist_keys)
            ),
            setting_artist_keys,
        )
        top_artists = stage(
            top_k(artist_stats, artist_order("track_count"), k, _SETTING_KEYS)
        )

        top_artist_songs = lookup_join_small(
            scored_songs, top_artists.select("artist_name").distinct(), ["artist_name"]
        )
        titles = _explode_audience_bits(
            collect_smallest_values(
                top_artist_songs, audience_artist_keys, "title", SAMPLE_TITLES
            )
        )
        sample_titles = collect_sample(
            titles.withColumn("title", F.explode("title")),
            setting_artist_keys,
            "title",
            SAMPLE_TITLES,
        )
        return top_artists.join(sample_titles, setting_artist_keys).select(
            *top_artists.columns, F.col("title").alias("sample_titles")
        )

    return _evaluate_requests(catalog, requests, compute_top_artists, ["song_id"])


def request_top_songs(
    catalog: DataFrame, requests: DataFrame, k: int = 20
) -> DataFrame:
    """Return each request's ``k`` most popular matching songs. Only the top ``k`` per audience can qualify."""

    def compute_top_songs(songs: DataFrame) -> DataFrame:
        candidates = top_k(
            filter_not_null(songs, SCORE), explore.popularity_order(), k, _AUDIENCE_KEYS
        )
        return explore.view_top_songs(
            _explode_audience_bits(candidates.drop("rank")), k, _SETTING_KEYS
        )

    return _evaluate_requests(
        catalog,
        requests,
        compute_top_songs,
        ["song_id", EXACT_SCORE, "release", "tempo", "duration"],
    )


def request_pages(
    catalog: DataFrame, requests: DataFrame, size: int = 250
) -> DataFrame:
    """Return each request's first page in catalog order. Only the first ``size`` songs per audience can qualify."""

    def compute_pages(songs: DataFrame) -> DataFrame:
        candidates = top_k(songs, catalog_order(), size, _AUDIENCE_KEYS)
        return explore.view_page(
            _explode_audience_bits(candidates.drop("rank")), size, _SETTING_KEYS
        )

    return _evaluate_requests(
        catalog,
        requests,
        compute_pages,
        ["song_id", EXACT_SCORE, *explore.PAGE_COLUMNS],
    )


def _has_valid_search_term() -> Column:
    return is_valid_pattern(search_pattern("search_term"))


def _evaluate_requests(
    catalog: DataFrame,
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to songs tagged with their audience and map its per-``bit`` results to request IDs."""
    observation = Observation()
    projected = catalog.select(*dict.fromkeys([*_FILTERED_COLUMNS, *columns]))
    songs = stage(projected.observe(observation, F.count("year").alias("dated")))
    all_undated = not observation.get["dated"]

    setting_struct = F.struct(
        "year_from",
        "year_to",
        nan_to_null("min_score").alias("min_score"),
        "search_term",
    )
    keyed_requests = requests.filter(_has_valid_search_term()).select(
        "request_id",
        setting_struct.alias("chosen"),
        F.to_json(setting_struct).alias("setting"),
    )
    settings = keyed_requests.drop("request_id").distinct().toLocalIterator()

    def evaluate_batch(batch: list[Row]) -> DataFrame:
        filters = [
            explore.CatalogFilter(*row.chosen, keep_undated=all_undated)
            for row in batch
        ]
        bit_flags = [
            F.when(catalog_filter.condition(), 1 << bit).otherwise(0)
            for bit, catalog_filter in enumerate(filters)
        ]
        eligible_songs = songs if all_undated else filter_not_null(songs, "year")
        batch_results = transform(
            eligible_songs.withColumn(
                "audience", sum(bit_flags, F.lit(0).cast("bigint"))
            )
        )
        return batch_results.withColumn(
            "setting",
            array_literal([row.setting for row in batch], "string")[F.col("bit")],
        )

    results = stage_all(
        catalog.sparkSession, map(evaluate_batch, _batch_settings(settings))
    )
    return keyed_requests.drop("chosen").join(results, "setting").drop("setting", "bit")


def _batch_settings(settings: Iterator[Row]) -> Iterator[list[Row]]:
    """Yield settings in batches. The first batch is yielded even if empty, so the result still has a schema."""
    yield list(islice(settings, SETTINGS_PER_PASS))
    while batch := list(islice(settings, SETTINGS_PER_PASS)):
        yield batch


def _explode_audience_bits(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per set ``bit`` in its audience bitmask."""
    bit_positions = F.sequence(F.lit(0), F.lit(SETTINGS_PER_PASS - 1))
    set_bits = F.filter(bit_positions, lambda bit: F.bit_get("audience", bit) == 1)
    return rows.withColumn("bit", F.explode(set_bits)).drop("audience")

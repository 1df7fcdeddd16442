"""Column names and Spark SQL types of the tables that the library reads and writes."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# Song popularity, from 0 to 1. Zero is a valid score, not a missing value.
SCORE = "song_hotttnesss"
PEAK_SCORE = f"peak_{SCORE}"
MEAN_SCORE = f"avg_{SCORE}"
POPULARITY_THRESHOLD = 0.5

AUDIO_FEATURES = ("tempo", "duration", "loudness")

SONG_VALUE_FIELDS: Fields = {
    "song_id": "string",
    "title": "string",
    "artist_id": "string",
    "artist_name": "string",
    "release": "string",
    "artist_location": "string",
    SCORE: "double",
    "year": "int",
    "artist_familiarity": "double",
    "artist_hotttnesss": "double",
    "tempo": "double",
    "duration": "double",
    "loudness": "double",
    "key": "int",
    "mode": "int",
    "time_signature": "int",
}
SONG_FIELDS: Fields = {**SONG_VALUE_FIELDS, "source_file": "string"}

# The fields of the metadata table in a song file, in file order.
METADATA_FIELDS: Fields = {
    "analyzer_version": "string",
    "artist_7digitalid": "int",
    "artist_familiarity": "double",
    "artist_hotttnesss": "double",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_location": "string",
    "artist_longitude": "double",
    "artist_mbid": "string",
    "artist_name": "string",
    "artist_playmeid": "int",
    "genre": "string",
    "idx_artist_terms": "int",
    "idx_similar_artists": "int",
    "release": "string",
    "release_7digitalid": "int",
    SCORE: "double",
    "song_id": "string",
    "title": "string",
    "track_7digitalid": "int",
}

# The fields of the audio analysis table in a song file, in file order.
ANALYSIS_FIELDS: Fields = {
    "analysis_sample_rate": "int",
    "audio_md5": "string",
    "danceability": "double",
    "duration": "double",
    "end_of_fade_in": "double",
    "energy": "double",
    "idx_bars_confidence": "int",
    "idx_bars_start": "int",
    "idx_beats_confidence": "int",
    "idx_beats_start": "int",
    "idx_sections_confidence": "int",
    "idx_sections_start": "int",
    "idx_segments_confidence": "int",
    "idx_segments_loudness_max": "int",
    "idx_segments_loudness_max_time": "int",
    "idx_segments_loudness_start": "int",
    "idx_segments_pitches": "int",
    "idx_segments_start": "int",
    "idx_segments_timbre": "int",
    "idx_tatums_confidence": "int",
    "idx_tatums_start": "int",
    "key": "int",
    "key_confidence": "double",
    "loudness": "double",
    "mode": "int",
    "mode_confidence": "double",
    "start_of_fade_out": "double",
    "tempo": "double",
    "time_signature": "int",
    "time_signature_confidence": "double",
    "track_id": "string",
}

# Start times, in seconds, of a track's bars, beats and tatums.
TIMING_FIELDS: Fields = {
    "bars_start": "array<double>",
    "beats_start": "array<double>",
    "tatums_start": "array<double>",
}

RECORD_FIELDS: Fields = {
    "source_file": "string",
    "track_id": "string",
    **SONG_VALUE_FIELDS,
    "genre": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
}

RHYTHM_RECORD_FIELDS: Fields = {
    "source_file": "string",
    "song_id": "string",
    "tempo": "double",
    "time_signature": "int",
    "mode": "int",
    "key": "int",
    **TIMING_FIELDS,
}

DELIVERY_FIELDS: Fields = {
    "delivery_id": "bigint",
    "source_file": "string",
    "modified_at": "timestamp",
    "arrived_at": "timestamp",
    **SONG_VALUE_FIELDS,
}

REQUEST_FIELDS: Fields = {
    "request_id": "bigint",
    "year_from": "int",
    "year_to": "int",
    "min_score": "double",
    "search_term": "string",
}


def packed_file_fields(path_column: str) -> Fields:
    """Return the schema of a packed table, which stores one file per row."""
    return {
        path_column: "string",
        "modified_at": "timestamp",
        "size_bytes": "bigint",
        "content": "binary",
    }


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Fields) -> str:
    """Convert the fields to a DDL schema string for Spark's readers."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in fields.items())

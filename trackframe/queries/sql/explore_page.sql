SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY position))::INT AS rank,
    title, artist_name, release, artist_location, year, song_hotttnesss, tempo, duration_minutes, loudness,
    key_label, mode_label, time_signature
FROM {{request_views}}
QUALIFY rank <= 250

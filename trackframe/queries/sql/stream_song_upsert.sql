SELECT song_id, title, artist_id, artist_name, release, artist_location, song_hotttnesss, year,
    artist_familiarity, artist_hotttnesss, tempo, duration, loudness, key, mode, time_signature, source_file,
    delivery_id, modified_at
FROM {{clean_deliveries}}
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, delivery_id DESC) = 1

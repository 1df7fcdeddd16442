WITH raw AS (SELECT * FROM song_records)
SELECT song_id, title, artist_id, artist_name, release, artist_location, song_hotttnesss, year,
    artist_familiarity, artist_hotttnesss, tempo, duration, loudness, key, mode, time_signature, source_file
FROM {{clean_values}}

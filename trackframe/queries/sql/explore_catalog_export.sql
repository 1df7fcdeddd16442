SELECT song_id, title, artist_name, release, artist_location, year, song_hotttnesss, tempo, duration, loudness,
    key_label, mode_label, time_signature
FROM {{catalog}}
WHERE year BETWEEN 1970 AND 2009 AND song_hotttnesss >= 5e-1

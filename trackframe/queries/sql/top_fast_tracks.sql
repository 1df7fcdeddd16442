SELECT (row_number() OVER (
        ORDER BY stored.tempo DESC, stored.artist_name NULLS FIRST, song_id NULLS LAST))::INT AS rank,
    title, artist_name, release, tempo, duration, song_hotttnesss
FROM {{catalog}}
WHERE stored.tempo > 0
QUALIFY rank <= 20

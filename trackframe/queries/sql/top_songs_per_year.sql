SELECT year,
    (row_number() OVER (PARTITION BY year
        ORDER BY stored.song_hotttnesss DESC, stored.artist_name NULLS FIRST, song_id NULLS LAST))::INT AS rank,
    song_id, title, artist_name, song_hotttnesss
FROM {{catalog}}
WHERE song_hotttnesss IS NOT NULL AND year IS NOT NULL
QUALIFY rank <= 10

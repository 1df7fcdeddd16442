SELECT (row_number() OVER (
        ORDER BY stored.song_hotttnesss DESC, stored.artist_name NULLS FIRST, song_id NULLS LAST))::INT AS rank,
    title, artist_name, release, year, song_hotttnesss
FROM {{catalog}}
WHERE song_hotttnesss IS NOT NULL
QUALIFY rank <= 20

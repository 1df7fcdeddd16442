SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY song_hotttnesss DESC, artist_name, position))::INT AS rank,
    title, artist_name, release, year, song_hotttnesss, tempo, duration
FROM {{request_views}}
WHERE song_hotttnesss IS NOT NULL
QUALIFY rank <= 20

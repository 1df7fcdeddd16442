WITH scored AS (
    SELECT *, max(song_hotttnesss) OVER (PARTITION BY artist_name) AS max_song_hotttnesss
    FROM {{dedup_titles}}
    WHERE song_hotttnesss::VARCHAR NOT LIKE '%nan'
)
SELECT dense_rank() OVER (ORDER BY max_song_hotttnesss DESC, artist_name NULLS LAST) AS artist_position,
    row_number() OVER (PARTITION BY artist_name ORDER BY song_hotttnesss DESC, title NULLS LAST) AS song_position,
    artist_name, max_song_hotttnesss, title, song_hotttnesss
FROM scored

SELECT year, count(*) AS song_count, count(*) FILTER (song_hotttnesss >= 5e-1) AS popular_song_count,
    round_even(max(song_hotttnesss) * 1000, 0) / 1000 AS peak_song_hotttnesss
FROM {{stream_song_upsert}}
WHERE year IS NOT NULL AND song_hotttnesss IS NOT NULL
GROUP BY year

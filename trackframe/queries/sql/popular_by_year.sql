SELECT year, count(*) AS popular_song_count
FROM {{dedup_songs}}
WHERE year IS NOT NULL AND song_hotttnesss >= 5e-1
GROUP BY year

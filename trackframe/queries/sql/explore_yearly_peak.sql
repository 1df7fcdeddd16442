SELECT request_id, year, max(song_hotttnesss) AS peak_song_hotttnesss
FROM {{request_views}}
WHERE year IS NOT NULL AND song_hotttnesss IS NOT NULL
GROUP BY request_id, year

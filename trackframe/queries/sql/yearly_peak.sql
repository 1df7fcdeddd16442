SELECT year, max(song_hotttnesss) AS peak_song_hotttnesss
FROM {{catalog}}
WHERE year IS NOT NULL AND song_hotttnesss IS NOT NULL
GROUP BY year

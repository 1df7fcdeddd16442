WITH songs AS {{dedup_songs}}
SELECT 'tempo' AS feature, count(tempo) AS value_count, quantile_disc(tempo, 0.5) AS median FROM songs
UNION ALL
SELECT 'duration', count(duration), quantile_disc(duration, 0.5) FROM songs

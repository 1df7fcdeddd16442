SELECT (floor(duration / 60) * 60)::INT AS duration_band_start, count(*) AS song_count,
    round_even(avg(song_hotttnesss) * 1000, 0) / 1000 AS avg_song_hotttnesss,
    (duration_band_start // 60) || '-' || (duration_band_start // 60 + 1) || ' min' AS duration_band_label
FROM {{dedup_songs}}
WHERE duration > 0 AND duration < pow(2, 31)
GROUP BY duration_band_start

SELECT (floor(tempo / 20) * 20)::INT AS tempo_band_start, count(*) AS song_count,
    round_even(avg(song_hotttnesss) * 1000, 0) / 1000 AS avg_song_hotttnesss,
    tempo_band_start || '-' || (tempo_band_start::BIGINT + 19) || ' BPM' AS tempo_band_label
FROM {{dedup_songs}}
WHERE tempo > 0 AND tempo < pow(2, 31)
GROUP BY tempo_band_start

SELECT year // 10 * 10 AS decade, count(*) AS song_count,
    avg(tempo) FILTER (tempo > 0) AS avg_tempo, avg(duration) FILTER (duration > 0) AS avg_duration,
    avg(loudness) AS avg_loudness, avg(song_hotttnesss) AS avg_song_hotttnesss,
    avg(mode) FILTER (mode IN (0, 1)) AS major_share
FROM {{dedup_songs}}
GROUP BY 1

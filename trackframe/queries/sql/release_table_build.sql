SELECT artist_id, release, count(*) AS song_count,
    sum(duration) FILTER (duration > 0 AND isfinite(duration)) AS total_duration,
    min(year) AS first_year, max(year) AS last_year, max(song_hotttnesss) AS peak_song_hotttnesss,
    first(title ORDER BY song_hotttnesss DESC, source_file) FILTER (song_hotttnesss IS NOT NULL) AS top_title
FROM {{dedup_songs}}
WHERE artist_id IS NOT NULL AND release IS NOT NULL
GROUP BY artist_id, release

SELECT song_id, count(*) AS file_count, min(source_file) AS kept_file,
    count(DISTINCT title) AS title_count, count(DISTINCT year) AS year_count,
    min(song_hotttnesss) AS min_score, max(song_hotttnesss) AS max_score,
    first(song_hotttnesss ORDER BY source_file) IS NULL AND count(song_hotttnesss) > 0 AS score_lost
FROM {{clean_song_records}}
GROUP BY song_id
HAVING count(*) > 1

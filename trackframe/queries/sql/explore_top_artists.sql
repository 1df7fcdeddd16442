SELECT request_id,
    (row_number() OVER (PARTITION BY request_id
        ORDER BY max(song_hotttnesss) DESC, count(song_id) DESC, artist_name))::INT AS rank,
    artist_name, max(song_hotttnesss) AS peak_song_hotttnesss, count(song_id) AS track_count,
    array_to_string(list_sort(list(DISTINCT title))[1:5], ', ') AS sample_titles
FROM {{request_views}}
WHERE song_hotttnesss IS NOT NULL
GROUP BY request_id, artist_name
QUALIFY rank <= 20

SELECT (row_number() OVER (ORDER BY max(song_hotttnesss) DESC, count(song_id) DESC, artist_name))::INT AS rank,
    artist_name, max(song_hotttnesss) AS peak_song_hotttnesss, count(song_id) AS track_count,
    array_to_string(list_sort(list(DISTINCT title))[1:5], ', ') AS sample_titles
FROM {{explore_catalog_export}}
GROUP BY artist_name
QUALIFY rank <= 20

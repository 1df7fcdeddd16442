SELECT (row_number() OVER (ORDER BY max(stored.song_hotttnesss) DESC, count(*) DESC, artist_name))::INT AS rank,
    artist_name, max(song_hotttnesss) AS peak_song_hotttnesss, count(*) AS track_count,
    array_to_string(list_sort(list(DISTINCT title))[1:5], ', ') AS sample_titles
FROM {{catalog}}
WHERE song_hotttnesss IS NOT NULL
GROUP BY artist_name
QUALIFY rank <= 20

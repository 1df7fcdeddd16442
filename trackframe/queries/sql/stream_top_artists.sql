WITH scored AS (
    SELECT coalesce(artist_name, 'Unknown artist') AS artist_name, coalesce(title, 'Untitled') AS title,
        song_hotttnesss
    FROM {{clean_deliveries}}
    WHERE song_hotttnesss IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY max(song_hotttnesss) DESC, count(*) DESC, artist_name))::INT AS rank,
    artist_name, round_even(max(song_hotttnesss) * 1000, 0) / 1000 AS peak_song_hotttnesss,
    count(*) AS delivery_count, array_to_string(list_sort(list(DISTINCT title))[1:5], ', ') AS sample_titles
FROM scored
GROUP BY artist_name
QUALIFY rank <= 20

SELECT request_id, valid, count(position) AS visible_songs, count(DISTINCT artist_name) AS visible_artists,
    avg(song_hotttnesss) AS avg_song_hotttnesss
FROM {{request_settings}} LEFT JOIN {{request_views}} USING (request_id)
GROUP BY request_id, valid

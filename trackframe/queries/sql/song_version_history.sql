SELECT delivery_id, song_id, title, artist_name, year, song_hotttnesss, modified_at AS valid_from,
    lead(modified_at) OVER (PARTITION BY song_id ORDER BY modified_at, delivery_id) AS valid_to
FROM {{clean_deliveries}}

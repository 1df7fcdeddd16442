SELECT source_file, title, song_id, artist_name, song_hotttnesss
FROM song_records
QUALIFY row_number() OVER (PARTITION BY title ORDER BY source_file) = 1

SELECT * FROM {{clean_song_records}}
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file) = 1

SELECT (row_number() OVER (ORDER BY source_file))::INT AS position,
    source_file, song_id, title, artist_name, year, song_hotttnesss
FROM song_records
QUALIFY position <= 10

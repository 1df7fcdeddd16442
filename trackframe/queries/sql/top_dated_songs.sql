SELECT (row_number() OVER (ORDER BY song_hotttnesss DESC, source_file))::INT AS rank,
    song_id, title, song_hotttnesss, year, genre
FROM song_records
WHERE song_hotttnesss::VARCHAR NOT LIKE '%nan' AND year <> 0
QUALIFY rank <= 10

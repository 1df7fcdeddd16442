SELECT genre, count(*) AS record_count FROM song_records GROUP BY genre

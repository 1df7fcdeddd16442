SELECT count(*) AS song_count, count(DISTINCT artist_id) AS artist_count,
    count(song_hotttnesss) AS songs_with_hotness, count(year) AS songs_with_year,
    count(artist_location) AS songs_with_location, min(year) AS min_year, max(year) AS max_year
FROM {{dedup_songs}}

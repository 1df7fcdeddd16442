-- NaN is found by its text, as in clean_values.
WITH coordinates AS (
    SELECT source_file, try_cast(replace(COLUMNS('^(artist_l.*itude)$')::VARCHAR, 'nan', '') AS DOUBLE) AS "\1"
    FROM song_records
), placed AS (
    SELECT songs.*, abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS located,
        CASE WHEN located THEN floor(artist_latitude)::INT END AS cell_latitude,
        CASE WHEN located THEN floor(artist_longitude)::INT END AS cell_longitude
    FROM {{dedup_songs}} AS songs JOIN coordinates USING (source_file)
), counted AS (
    SELECT *, count(artist_location) OVER (PARTITION BY cell_latitude, cell_longitude, artist_location) AS mentions
    FROM placed
)
SELECT cell_latitude, cell_longitude,
    first(artist_location ORDER BY mentions DESC, artist_location) AS artist_location,
    count(*) AS song_count, count(DISTINCT artist_id) AS artist_count, avg(song_hotttnesss) AS avg_song_hotttnesss
FROM counted
GROUP BY cell_latitude, cell_longitude

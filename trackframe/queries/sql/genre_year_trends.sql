WITH genres AS (
    SELECT source_file, nullif(regexp_replace(replace(genre, chr(0), ''),
        '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS genre
    FROM song_records
)
SELECT genre, year, count(*) AS song_count, max(song_hotttnesss) AS peak_song_hotttnesss,
    count(*) FILTER (song_hotttnesss >= 5e-1) AS popular_song_count
FROM {{dedup_songs}} JOIN genres USING (source_file)
WHERE year IS NOT NULL AND song_hotttnesss IS NOT NULL
GROUP BY genre, year

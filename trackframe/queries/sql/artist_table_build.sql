WITH counted AS (
    SELECT *, count(artist_name) OVER (PARTITION BY artist_id, artist_name) AS name_uses,
        count(artist_location) OVER (PARTITION BY artist_id, artist_location) AS location_uses
    FROM {{dedup_songs}}
    WHERE artist_id IS NOT NULL
)
SELECT artist_id, first(c.artist_name ORDER BY name_uses DESC, c.artist_name) AS artist_name,
    first(c.artist_location ORDER BY location_uses DESC, c.artist_location) AS artist_location,
    count(DISTINCT c.artist_name) AS name_count, count(*) AS song_count,
    count(*) FILTER (song_hotttnesss >= 5e-1) AS popular_song_count,
    max(song_hotttnesss) AS peak_song_hotttnesss, min(year) AS first_year, max(year) AS last_year
FROM counted AS c
GROUP BY artist_id

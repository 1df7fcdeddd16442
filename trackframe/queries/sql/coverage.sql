SELECT field, filled_count, song_count, filled_count / greatest(song_count, 1) AS share
FROM (SELECT song_count, songs_with_year AS year, songs_with_location AS artist_location FROM {{overview}})
UNPIVOT (filled_count FOR field IN (year, artist_location))

WITH tracks AS (SELECT song_id, count(*) AS n FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id),
rhythm AS (SELECT song_id, count(*) AS n FROM rhythm_records WHERE song_id IS NOT NULL GROUP BY song_id),
per_id AS (
    SELECT song_id, coalesce(tracks.n, 0) AS track_rows, coalesce(rhythm.n, 0) AS rhythm_rows
    FROM tracks FULL JOIN rhythm USING (song_id)
)
SELECT track_rows, rhythm_rows, count(*) AS id_count, track_rows * rhythm_rows * count(*) AS joined_rows,
    min(song_id) AS example_id
FROM per_id
GROUP BY track_rows, rhythm_rows

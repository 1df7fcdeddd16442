-- Every song as displayed, beside the stored values that rankings order by.
SELECT song_id, coalesce(s.title, 'Untitled') AS title, coalesce(s.artist_name, 'Unknown artist') AS artist_name,
    coalesce(s.release, 'Unknown release') AS release,
    coalesce(s.artist_location, 'Unknown location') AS artist_location, year,
    round_even(s.song_hotttnesss * 1000, 0) / 1000 AS song_hotttnesss, artist_familiarity, artist_hotttnesss,
    round_even(s.tempo * 10, 0) / 10 AS tempo, round_even(s.duration * 10, 0) / 10 AS duration,
    round_even(s.loudness * 10, 0) / 10 AS loudness, key, mode, time_signature,
    round_even(round_even(s.duration * 10, 0) / 10 / 60 * 100, 0) / 100 AS duration_minutes,
    CASE WHEN key BETWEEN 0 AND 11
        THEN ['C', 'C#/Db', 'D', 'D#/Eb', 'E', 'F', 'F#/Gb', 'G', 'G#/Ab', 'A', 'A#/Bb', 'B'][key + 1]
        ELSE 'Unknown' END AS key_label,
    CASE mode WHEN 0 THEN 'Minor' WHEN 1 THEN 'Major' ELSE 'Unknown' END AS mode_label,
    s AS stored
FROM {{dedup_songs}} AS s

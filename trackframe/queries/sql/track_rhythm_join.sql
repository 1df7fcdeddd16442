SELECT t.source_file AS track_file, r.source_file AS rhythm_file, song_id, t.track_id, t.title, t.duration,
    t.year, t.song_hotttnesss, r.tempo, r.bars_start, r.beats_start, r.time_signature, r.tatums_start,
    r.mode, r.key
FROM song_records AS t JOIN rhythm_records AS r USING (song_id)

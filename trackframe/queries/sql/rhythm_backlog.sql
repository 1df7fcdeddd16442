SELECT source_file, track_id, song_id FROM song_records ANTI JOIN rhythm_records USING (source_file)

SELECT id, line_no,
    try_cast(f[2] AS INT) AS analysis_sample_rate,
    f[3] AS audio_md5,
    try_cast(f[4] AS DOUBLE) AS danceability,
    try_cast(f[5] AS DOUBLE) AS duration,
    try_cast(f[6] AS DOUBLE) AS end_of_fade_in,
    try_cast(f[7] AS DOUBLE) AS energy,
    try_cast(f[8] AS INT) AS idx_bars_confidence,
    try_cast(f[9] AS INT) AS idx_bars_start,
    try_cast(f[10] AS INT) AS idx_beats_confidence,
    try_cast(f[11] AS INT) AS idx_beats_start,
    try_cast(f[12] AS INT) AS idx_sections_confidence,
    try_cast(f[13] AS INT) AS idx_sections_start,
    try_cast(f[14] AS INT) AS idx_segments_confidence,
    try_cast(f[15] AS INT) AS idx_segments_loudness_max,
    try_cast(f[16] AS INT) AS idx_segments_loudness_max_time,
    try_cast(f[17] AS INT) AS idx_segments_loudness_start,
    try_cast(f[18] AS INT) AS idx_segments_pitches,
    try_cast(f[19] AS INT) AS idx_segments_start,
    try_cast(f[20] AS INT) AS idx_segments_timbre,
    try_cast(f[21] AS INT) AS idx_tatums_confidence,
    try_cast(f[22] AS INT) AS idx_tatums_start,
    try_cast(f[23] AS INT) AS key,
    try_cast(f[24] AS DOUBLE) AS key_confidence,
    try_cast(f[25] AS DOUBLE) AS loudness,
    try_cast(f[26] AS INT) AS mode,
    try_cast(f[27] AS DOUBLE) AS mode_confidence,
    try_cast(f[28] AS DOUBLE) AS start_of_fade_out,
    try_cast(f[29] AS DOUBLE) AS tempo,
    try_cast(f[30] AS INT) AS time_signature,
    try_cast(f[31] AS DOUBLE) AS time_signature_confidence,
    f[32] AS track_id
FROM {{csv_records}}
WHERE source = 'analysis_csv' AND line_no > 0

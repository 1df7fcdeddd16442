SELECT id, line_no,
    f[2] AS analyzer_version,
    try_cast(f[3] AS INT) AS artist_7digitalid,
    try_cast(f[4] AS DOUBLE) AS artist_familiarity,
    try_cast(f[5] AS DOUBLE) AS artist_hotttnesss,
    f[6] AS artist_id,
    try_cast(f[7] AS DOUBLE) AS artist_latitude,
    f[8] AS artist_location,
    try_cast(f[9] AS DOUBLE) AS artist_longitude,
    f[10] AS artist_mbid,
    f[11] AS artist_name,
    try_cast(f[12] AS INT) AS artist_playmeid,
    f[13] AS genre,
    try_cast(f[14] AS INT) AS idx_artist_terms,
    try_cast(f[15] AS INT) AS idx_similar_artists,
    f[16] AS release,
    try_cast(f[17] AS INT) AS release_7digitalid,
    try_cast(f[18] AS DOUBLE) AS song_hotttnesss,
    f[19] AS song_id,
    f[20] AS title,
    try_cast(f[21] AS INT) AS track_7digitalid
FROM {{csv_records}}
WHERE source = 'metadata_csv' AND line_no > 0

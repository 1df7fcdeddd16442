-- The relation named "raw" with the marks for missing values made null.
-- NaN is found by its text: DuckDB can wrongly rule out isnan from Parquet statistics, which omit NaN.
SELECT
    nullif(regexp_replace(
        replace(COLUMNS('^(song_id|title|artist_id|artist_name|release|artist_location)$'), chr(0), ''),
        '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'), '') AS "\1",
    try_cast(replace(
        COLUMNS('^(song_hotttnesss|artist_familiarity|artist_hotttnesss|tempo|duration|loudness)$')::VARCHAR,
        'nan', '') AS DOUBLE) AS "\1",
    if(year > 0, year, NULL) AS year,
    COLUMNS('^(key|mode|time_signature|source_file|delivery_id|modified_at|arrived_at)$')
FROM raw

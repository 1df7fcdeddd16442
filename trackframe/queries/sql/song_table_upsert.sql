WITH versions AS (SELECT * FROM {{stream_song_upsert}} UNION ALL BY NAME SELECT * FROM {{dedup_songs}})
SELECT * EXCLUDE (delivery_id),
    CASE WHEN count(*) OVER (PARTITION BY song_id) = 2 THEN 'updated'
        WHEN delivery_id IS NULL THEN 'kept' ELSE 'inserted' END AS change
FROM versions
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivery_id NULLS LAST) = 1

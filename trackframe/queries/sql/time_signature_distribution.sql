SELECT time_signature, count(*) AS song_count, time_signature || '/4' AS time_signature_label
FROM {{dedup_songs}}
WHERE time_signature IS NOT NULL
GROUP BY time_signature

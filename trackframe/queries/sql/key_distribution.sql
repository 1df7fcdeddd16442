SELECT key, count(*) AS song_count, key_label FROM {{catalog}} WHERE key IS NOT NULL GROUP BY key, key_label

SELECT mode, count(*) AS song_count, mode_label FROM {{catalog}} WHERE mode IS NOT NULL GROUP BY mode, mode_label

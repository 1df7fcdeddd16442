WITH raw AS (SELECT DISTINCT * FROM song_deliveries)
SELECT * FROM {{clean_values}}

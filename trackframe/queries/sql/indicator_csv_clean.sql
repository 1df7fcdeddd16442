SELECT id AS file_id, f[1] AS year, f[3] AS population, f[5] AS unemployment_rate
FROM {{csv_records}}
WHERE source = 'indicator_csv' AND line_no > 0 AND f[1] <> 'Units' AND f[3] IS NOT NULL AND f[5] IS NOT NULL

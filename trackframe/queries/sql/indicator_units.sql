SELECT id AS file_id, line_no, f[3] AS population_unit, f[5] AS unemployment_rate_unit
FROM {{csv_records}}
WHERE source = 'indicator_csv' AND line_no > 0 AND f[1] = 'Units'

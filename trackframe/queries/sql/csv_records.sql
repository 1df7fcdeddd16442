-- The records of all three CSV tables, each as a list of its fields with null for an empty one.
WITH lines AS (
    SELECT 'analysis_csv' AS source, export_id AS id, line_no, line FROM analysis_csv
    UNION ALL SELECT 'metadata_csv', export_id, line_no, line FROM metadata_csv
    UNION ALL SELECT 'indicator_csv', file_id, line_no, line FROM indicator_csv
)
SELECT source, id, line_no, [
    nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS f
FROM lines

SELECT row_number() OVER (ORDER BY side, id, line_no) - 1 AS row_index, * EXCLUDE (side, id, line_no)
FROM (
    SELECT 1 AS side, * FROM {{analysis_export_records}}
    UNION ALL BY NAME
    SELECT 2 AS side, * FROM {{metadata_export_records}}
)

SELECT id AS export_id, line_no - 1 AS row_index, * EXCLUDE (id, line_no)
FROM {{analysis_export_records}} JOIN {{metadata_export_records}} USING (id, line_no)

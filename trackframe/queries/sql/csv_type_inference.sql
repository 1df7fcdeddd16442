WITH records AS (SELECT * FROM {{csv_records}} WHERE source <> 'indicator_csv'),
names AS (
    SELECT source, unnest(f) AS column_name, generate_subscripts(f, 1) AS place
    FROM (SELECT source, first(f ORDER BY id) AS f FROM records WHERE line_no = 0 GROUP BY source)
), cells AS (
    SELECT names.source, column_name, f[place] AS cell
    FROM names LEFT JOIN records ON names.source = records.source AND line_no > 0
    WHERE column_name IS NOT NULL
)
SELECT source, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
            FILTER (cell IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count,
    CASE WHEN inferred_type <> 'string' THEN min(try_cast(cell AS DOUBLE)) END AS min_value,
    CASE WHEN inferred_type <> 'string' THEN max(try_cast(cell AS DOUBLE)) END AS max_value
FROM cells
GROUP BY source, column_name

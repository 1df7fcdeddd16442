WITH numbers AS (
    SELECT id, line_no, [
        CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(field AS DOUBLE) END
        FOR field IN f
    ] AS n
    FROM {{csv_records}}
    WHERE source = 'indicator_csv' AND line_no > 0 AND f[1] IS DISTINCT FROM 'Units'
)
SELECT id AS file_id, line_no, try_cast(trunc(n[1]) AS INT) AS year,
    try_cast(trunc(n[3]) AS BIGINT) AS population, n[5] AS unemployment_rate
FROM numbers

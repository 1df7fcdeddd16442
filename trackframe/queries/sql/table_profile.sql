WITH layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS position, (count(*) OVER ())::INT AS column_count,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
            AS data_type
    FROM (DESCRIBE song_records)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM song_records)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT column_name, position, data_type, count(name) AS row_count, column_count,
    count(name) - count(cell) AS null_count,
    count(*) FILTER (CASE
        WHEN data_type = 'string' THEN regexp_full_match(cell, '[\x00\pZ\x09-\x0D\x1C-\x1F\x85]*')
        WHEN data_type = 'double' THEN isnan(try_cast(cell AS DOUBLE))
        WHEN column_name = 'year' THEN try_cast(cell AS INT) < 1
    END) AS marked_count
FROM layout LEFT JOIN cells ON name = column_name
GROUP BY column_name, position, data_type, column_count

WITH listed AS {{file_discovery}}, scopes AS (
    SELECT 'any_depth' AS scope, count(*) AS file_count, sum(size_bytes) AS size FROM listed
    UNION ALL
    SELECT 'three_deep', count(*), sum(size_bytes) FROM listed WHERE in_fixed_layout
)
SELECT scope, file_count, coalesce(size, 0)::BIGINT AS total_bytes,
    round_even(total_bytes / pow(1024, 3) * 100, 0) / 100 AS total_gib
FROM scopes

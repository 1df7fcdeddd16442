WITH sides AS (
    SELECT true AS is_raw, year, song_hotttnesss AS score FROM song_records
    UNION ALL
    SELECT false, year, song_hotttnesss FROM {{dedup_songs}}
)
SELECT year, count(*) FILTER (is_raw) AS raw_count, count(*) FILTER (NOT is_raw) AS song_count,
    count(*) FILTER (is_raw AND score >= 5e-1) AS raw_popular,
    count(*) FILTER (NOT is_raw AND score >= 5e-1) AS song_popular,
    max(score) FILTER (is_raw) AS raw_peak, max(score) FILTER (NOT is_raw) AS song_peak,
    coalesce(raw_peak = song_peak AND raw_popular = song_popular, false) AS agrees
FROM sides
WHERE score::VARCHAR NOT LIKE '%nan' AND year <> 0
GROUP BY year

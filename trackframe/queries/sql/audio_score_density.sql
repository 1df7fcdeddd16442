WITH points AS (
    SELECT unnest(['tempo', 'duration', 'loudness']) AS feature, unnest([tempo, duration, loudness]) AS measure,
        unnest([10, 30, 2]) AS width, song_hotttnesss * 10 AS tenths
    FROM {{dedup_songs}}
), cells AS (
    SELECT feature, try_cast(floor(measure / width) * width AS INT) AS feature_start, floor(tenths) / 10 AS score_start
    FROM points
    WHERE abs(measure) < 2 ** 31 AND abs(tenths) < 2 ** 31
)
SELECT feature, feature_start, score_start, count(*) AS song_count
FROM cells
WHERE feature_start IS NOT NULL
GROUP BY feature, feature_start, score_start

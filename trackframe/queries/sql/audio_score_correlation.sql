WITH pairs AS (
    SELECT feature, x, y
    FROM (SELECT tempo, duration, loudness, song_hotttnesss AS y FROM {{dedup_songs}})
    UNPIVOT (x FOR feature IN (tempo, duration, loudness))
    WHERE isfinite(x) AND isfinite(y)
)
SELECT feature, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (VALUES ('tempo'), ('duration'), ('loudness')) AS features (feature)
LEFT JOIN pairs USING (feature)
GROUP BY feature

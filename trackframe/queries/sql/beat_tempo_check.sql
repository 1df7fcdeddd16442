WITH finite AS (
    SELECT source_file, tempo,
        coalesce([t FOR t IN bars_start IF isfinite(t)], []) AS bars,
        coalesce([t FOR t IN beats_start IF isfinite(t)], []) AS beats,
        coalesce([t FOR t IN tatums_start IF isfinite(t)], []) AS tatums
    FROM rhythm_records
)
SELECT source_file, len(bars)::INT AS bar_count, len(beats)::INT AS beat_count, len(tatums)::INT AS tatum_count,
    60e0 * (len(beats) - 1) / nullif(list_max(beats) - list_min(beats), 0) AS beat_tempo,
    CASE WHEN isfinite(tempo) AND tempo > 0 THEN beat_tempo / tempo END AS tempo_ratio
FROM finite

SELECT * EXCLUDE (stored), min(year) OVER () AS range_from, max(year) OVER () AS range_to
FROM {{catalog}}
QUALIFY year IS NOT NULL OR range_from IS NULL

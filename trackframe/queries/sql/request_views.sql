-- One row for each request and song that is visible to it.
WITH shown AS (SELECT *, count(year) OVER () = 0 AS no_years FROM {{sorted_catalog}}),
settings AS MATERIALIZED (SELECT * FROM {{request_settings}} WHERE valid)
SELECT request_id, shown.*
FROM settings JOIN shown
    ON (no_years OR year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year))
    AND (coalesce(min_score, 0) <= 0 OR isnan(min_score) OR song_hotttnesss >= min_score)
    AND CASE WHEN term = '' THEN true
        ELSE regexp_matches(artist_name, term, 'i') OR regexp_matches(title, term, 'i') END

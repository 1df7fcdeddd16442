SELECT row_number() OVER (ORDER BY stored.song_hotttnesss DESC NULLS LAST, year NULLS LAST, song_id NULLS LAST)
        AS position,
    * EXCLUDE (stored)
FROM {{catalog}}

SELECT song_id, title, artist_name, year, song_hotttnesss
FROM {{catalog}}
WHERE regexp_matches(artist_name, 'café|ночь|unknown|^intro$', 'i')
    OR regexp_matches(title, 'café|ночь|unknown|^intro$', 'i')

SELECT make_timestamp(epoch_us(modified_at))::DATE AS modified_day, count(*) AS delivery_count,
    count(song_hotttnesss) AS with_score, count(year) AS with_year, count(artist_location) AS with_location,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000) AS late_count
FROM {{clean_deliveries}}
GROUP BY modified_day

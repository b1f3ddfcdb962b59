SELECT release_year, name_key, count(DISTINCT album_key)::INT AS album_count
FROM feed_records JOIN split_artist_credits USING (line_no)
WHERE album_key IS NOT NULL AND release_year IS NOT NULL
GROUP BY release_year, name_key

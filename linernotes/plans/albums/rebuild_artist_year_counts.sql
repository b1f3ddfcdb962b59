SELECT release_year, artist_id, count(*)::INT AS album_count
FROM album_artist JOIN album USING (album_id)
WHERE release_year IS NOT NULL
GROUP BY release_year, artist_id

SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared_tracks,
       count(DISTINCT album.album_id) AS shared_albums, min(release_year) AS first_year, max(release_year) AS last_year
FROM valid_credits a JOIN valid_credits b USING (track_id) JOIN track USING (track_id) LEFT JOIN album USING (album_id)
WHERE a.artist_id < b.artist_id
GROUP BY artist_a, artist_b

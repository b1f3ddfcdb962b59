SELECT artist_id, 'all' AS year_label, count(album.album_id) AS total_albums, count(release_year) AS listed_albums
FROM artist LEFT JOIN album_artist USING (artist_id) LEFT JOIN album USING (album_id)
GROUP BY artist_id
UNION ALL
SELECT artist_id, release_year::VARCHAR, album_count, album_count FROM yearly_artist_ranking

SELECT 'artist' AS entity, name_key AS natural_key, line_no AS first_line_no,
       (SELECT coalesce(max(artist_id), 0) FROM artist) + row_number() OVER (ORDER BY line_no, credit_no) AS new_id
FROM feed_artists ANTI JOIN artist USING (name_key)
UNION ALL
SELECT 'album', album_key, line_no,
       (SELECT coalesce(max(album_id), 0) FROM album) + row_number() OVER (ORDER BY line_no)
FROM feed_albums ANTI JOIN album USING (album_key)
UNION ALL
SELECT 'track', track_hash, first_line_no,
       (SELECT coalesce(max(track_id), 0) FROM track) + row_number() OVER (ORDER BY first_line_no)
FROM feed_tracks ANTI JOIN track USING (track_hash)

SELECT album_key, album_name, release_date, line_no AS first_line_no,
       (SELECT count(*) FROM feed_records r WHERE r.album_key = a.album_key) AS mentions
FROM feed_albums a ANTI JOIN album USING (album_key)

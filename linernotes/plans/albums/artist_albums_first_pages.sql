WITH listed AS (
    SELECT artist_id, album_id, album_name, release_year,
           (row_number() OVER (own ORDER BY release_year DESC NULLS LAST, album_id))::INT AS item_no,
           count(*) OVER own AS total_albums, count(release_year) OVER own > 20 AS has_next
    FROM album_artist JOIN album USING (album_id) JOIN artist USING (artist_id)
    WINDOW own AS (PARTITION BY artist_id)
)
SELECT l.artist_id, l.item_no, l.album_id, l.album_name, l.release_year, l.total_albums, l.has_next,
       CASE WHEN l.has_next THEN translate(to_base64(encode(
           json_object('releaseYear', e.release_year, 'albumId', e.album_id))), '+/=', '-_') END AS next_cursor
FROM listed l LEFT JOIN listed e ON e.artist_id = l.artist_id AND e.item_no = 20
WHERE l.item_no <= 20 AND l.release_year IS NOT NULL

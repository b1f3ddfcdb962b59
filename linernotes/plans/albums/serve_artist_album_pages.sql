WITH asked AS (
    SELECT * FROM accepted_requests WHERE endpoint = 'artist_albums'
), owned AS (
    SELECT r.* RENAME (release_year AS asked_year), a.album_id, a.album_name, a.release_year
    FROM asked r JOIN album_artist l ON l.artist_id = r.artist_id JOIN album a ON a.album_id = l.album_id
    WHERE r.release_year IS NULL OR a.release_year = r.release_year
), items AS (
    SELECT request_id, album_id, album_name, release_year, count(*) OVER own > page_size AS has_next,
           row_number() OVER (own ORDER BY release_year DESC, album_id) AS item_no
    FROM owned
    WHERE release_year IS NOT NULL
      AND CASE WHEN cursor_id IS NULL THEN true
               WHEN asked_year IS NOT NULL THEN album_id > cursor_id
               WHEN cursor_year IS NULL THEN true
               ELSE release_year < cursor_year OR (release_year = cursor_year AND album_id > cursor_id) END
    WINDOW own AS (PARTITION BY request_id)
    QUALIFY item_no <= page_size
)
SELECT r.request_id, coalesce(i.item_no, 0)::INT AS item_no, i.album_id, i.album_name, i.release_year,
       (SELECT count(*) FROM owned o WHERE o.request_id = r.request_id) AS total_albums,
       coalesce(i.has_next, false) AS has_next,
       CASE WHEN i.has_next THEN translate(to_base64(encode(json_object(
           'releaseYear', if(r.release_year IS NULL, e.release_year, NULL), 'albumId', e.album_id))), '+/=', '-_')
       END AS next_cursor
FROM asked r
LEFT JOIN items i ON i.request_id = r.request_id
LEFT JOIN items e ON e.request_id = r.request_id AND e.item_no = r.page_size

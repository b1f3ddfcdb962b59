WITH asked AS (
    SELECT * FROM accepted_requests WHERE endpoint = 'artist_stats'
), lists AS (
    SELECT release_year, artist_id, artist_name, album_count FROM yearly_artist_ranking
    UNION ALL SELECT NULL, artist_id, artist_name, album_count FROM artist_album_ranking
), items AS (
    SELECT request_id, l.artist_id, artist_name, album_count, count(*) OVER own > page_size AS has_next,
           row_number() OVER (own ORDER BY album_count DESC, l.artist_id) AS item_no
    FROM asked r JOIN lists l ON l.release_year IS NOT DISTINCT FROM r.release_year
    WHERE cursor_id IS NULL OR album_count < cursor_count OR (album_count = cursor_count AND l.artist_id > cursor_id)
    WINDOW own AS (PARTITION BY request_id)
    QUALIFY item_no <= page_size
)
SELECT r.request_id, coalesce(i.item_no, 0)::INT AS item_no, i.artist_id, i.artist_name, i.album_count,
       (SELECT count(*) FROM album a WHERE r.release_year IS NULL OR a.release_year = r.release_year) AS total_albums,
       coalesce(i.has_next, false) AS has_next,
       CASE WHEN i.has_next THEN translate(to_base64(encode(
           json_object('albumCount', e.album_count, 'artistId', e.artist_id))), '+/=', '-_') END AS next_cursor
FROM asked r
LEFT JOIN items i ON i.request_id = r.request_id
LEFT JOIN items e ON e.request_id = r.request_id AND e.item_no = r.page_size

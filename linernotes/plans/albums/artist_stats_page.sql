-- The first page of the ranking over all years.
WITH whole AS (
    SELECT (SELECT count(*) FROM album) AS total_albums, count(*) > 20 AS has_next,
           any_value(json_object('albumCount', album_count, 'artistId', artist_id)) FILTER (rank_no = 20) AS last_item
    FROM artist_album_ranking
)
SELECT coalesce(rank_no, 0)::INT AS item_no, artist_id, artist_name, album_count, total_albums, has_next,
       CASE WHEN has_next THEN translate(to_base64(encode(last_item)), '+/=', '-_') END AS next_cursor
FROM whole LEFT JOIN artist_album_ranking ON rank_no <= 20

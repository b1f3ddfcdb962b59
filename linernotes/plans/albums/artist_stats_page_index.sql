WITH pages AS (
    SELECT release_year, ((rank_no - 1) // 20 + 1)::INT AS page_no, count(*)::INT AS item_count,
           arg_min(artist_id, rank_no) AS first_artist_id, arg_max(artist_id, rank_no) AS last_artist_id,
           min(album_count) AS last_album_count
    FROM yearly_artist_ranking GROUP BY release_year, page_no
)
SELECT *, page_no < max(page_no) OVER (PARTITION BY release_year) AS has_next,
       CASE WHEN has_next THEN translate(to_base64(encode(
           json_object('albumCount', last_album_count, 'artistId', last_artist_id))), '+/=', '-_') END AS next_cursor
FROM pages

SELECT request_id, endpoint, deliveries,
       CASE WHEN endpoint IS NULL OR endpoint NOT IN ('like', 'artist_stats', 'artist_albums', 'top_likes')
            THEN 'unknown_endpoint'
            WHEN (endpoint = 'like' AND coalesce(track_id, 0) <= 0)
              OR (endpoint = 'artist_albums' AND coalesce(artist_id, 0) <= 0)
              OR (endpoint IN ('artist_stats', 'artist_albums')
                  AND (release_year NOT BETWEEN 1900 AND 2100 OR page_size NOT BETWEEN 1 AND 200))
              OR (endpoint = 'top_likes' AND (window_minutes NOT BETWEEN 1 AND 1440 OR top_limit NOT BETWEEN 1 AND 200))
            THEN 'invalid'
            WHEN cursor_state = 'bad' THEN 'bad_cursor'
            WHEN endpoint = 'artist_albums' AND artist_id NOT IN (SELECT artist_id FROM artist) THEN 'artist_not_found'
            WHEN endpoint = 'like' AND track_id NOT IN (SELECT track_id FROM track) THEN 'unknown_track'
            ELSE 'ok' END AS status
FROM (SELECT *, count(*) AS deliveries FROM api_request GROUP BY ALL) LEFT JOIN decode_page_cursors USING (request_id)

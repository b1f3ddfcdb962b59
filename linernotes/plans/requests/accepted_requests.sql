-- Each request that can be answered, once, with its defaults filled in and its cursor decoded.
SELECT DISTINCT request_id, r.endpoint, received_at, track_id, artist_id, release_year,
       coalesce(page_size, 20) AS page_size, coalesce(window_minutes, 60) AS window_minutes,
       coalesce(top_limit, 10) AS top_limit, cursor_count, cursor_year, cursor_id
FROM api_request r JOIN validate_api_requests USING (request_id) LEFT JOIN decode_page_cursors USING (request_id)
WHERE status = 'ok'

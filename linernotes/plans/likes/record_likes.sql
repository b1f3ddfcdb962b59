SELECT request_id, track_id, status,
       CASE WHEN status = 'ok' THEN coalesce(like_count, 0)
            + row_number() OVER (PARTITION BY track_id ORDER BY received_at, request_id) END AS like_count
FROM (SELECT DISTINCT request_id, received_at, track_id FROM api_request WHERE endpoint = 'like')
JOIN validate_api_requests USING (request_id) LEFT JOIN track_like_counter USING (track_id)

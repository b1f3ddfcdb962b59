SELECT request_id, track_id, received_at AS created_at, timezone('UTC', received_at)::DATE AS like_date
FROM accepted_requests
WHERE endpoint = 'like'

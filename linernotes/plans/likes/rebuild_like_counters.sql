SELECT track_id, count(event_id) AS like_count, max(e.created_at) AS updated_at
FROM track LEFT JOIN track_like_event e USING (track_id)
GROUP BY track_id

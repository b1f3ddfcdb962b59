SELECT track_id, coalesce(like_count, 0) AS like_count, updated_at
FROM track LEFT JOIN track_like_counter USING (track_id)

SELECT track_id, sum(like_count)::BIGINT AS like_count, max(updated_at) AS updated_at
FROM (
    SELECT track_id, like_count, updated_at FROM track_like_counter
    UNION ALL SELECT track_id, 1, created_at FROM stream_like_log
)
GROUP BY track_id

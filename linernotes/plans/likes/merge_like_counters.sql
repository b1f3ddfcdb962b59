WITH added AS (
    SELECT track_id, count(*) AS likes, max(created_at) AS last_at
    FROM track_like_event SEMI JOIN track USING (track_id)
    WHERE coalesce(created_at > (SELECT max(updated_at) FROM track_like_counter), true)
    GROUP BY track_id
)
SELECT track_id, coalesce(like_count, 0) + coalesce(likes, 0) AS like_count, coalesce(likes, 0) AS added_likes,
       coalesce(last_at, updated_at) AS updated_at
FROM track_like_counter FULL JOIN added USING (track_id)

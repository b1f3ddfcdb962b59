WITH counted AS (
    SELECT track_id, count(*) AS likes
    FROM track_like_event
    WHERE coalesce(created_at <= (SELECT max(updated_at) FROM track_like_counter), true)
    GROUP BY track_id
)
SELECT track_id, coalesce(like_count, 0) AS stored_likes, coalesce(likes, 0) AS logged_likes,
       stored_likes - logged_likes AS difference,
       CASE WHEN like_count IS NULL THEN 'missing_counter' WHEN difference > 0 THEN 'too_high' ELSE 'too_low'
       END AS finding
FROM track_like_counter FULL JOIN counted USING (track_id)
WHERE difference <> 0

WITH rolling AS (
    SELECT track_id, created_at, count(*) OVER (
        PARTITION BY track_id ORDER BY epoch_us(created_at) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS likes
    FROM track_like_event
)
SELECT track_id, max(likes) AS peak_likes, first(created_at ORDER BY likes DESC, created_at) AS peak_at,
       count(*) AS total_likes
FROM rolling
GROUP BY track_id

WITH moments AS (
    SELECT track_id, created_at, count(*) AS likes,
           coalesce(epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY track_id ORDER BY created_at))
                    > 300000000, true) AS opens
    FROM track_like_event GROUP BY track_id, created_at
), chained AS (
    SELECT *, max(created_at) FILTER (opens) OVER (PARTITION BY track_id ORDER BY created_at) AS burst_start
    FROM moments
)
SELECT track_id, burst_start, max(created_at) AS burst_end, sum(likes)::BIGINT AS likes
FROM chained
GROUP BY track_id, burst_start
HAVING sum(likes) >= 5

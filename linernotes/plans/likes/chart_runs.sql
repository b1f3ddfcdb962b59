WITH entries AS (
    SELECT *, epoch(hour_start) - epoch(lag(hour_start) OVER (PARTITION BY track_id ORDER BY hour_start))
              IS DISTINCT FROM 3600 AS enters
    FROM top_likes_per_hour
), runs AS (
    SELECT *, max(hour_start) FILTER (enters) OVER (PARTITION BY track_id ORDER BY hour_start) AS run_start FROM entries
)
SELECT track_id, run_start, count(*)::INT AS run_hours, min(rank_no) AS best_rank, sum(inc_count)::BIGINT AS likes
FROM runs
GROUP BY track_id, run_start

WITH windowed AS (
    SELECT track_id, title,
           timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', e.created_at))
                           - to_minutes(unnest(range(0, 60, 5)))) AS window_start
    FROM track_like_event e JOIN track USING (track_id)
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id))::INT AS rank_no,
       track_id, count(*) AS inc_count, title
FROM windowed
GROUP BY window_start, track_id, title
QUALIFY rank_no <= 10

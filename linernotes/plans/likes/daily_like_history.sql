WITH daily AS (SELECT track_id, like_date, count(*) AS likes FROM aged_like_events GROUP BY track_id, like_date)
SELECT d.track_id, d.like_date, d.likes,
       (sum(d.likes) OVER (PARTITION BY d.track_id ORDER BY d.like_date))::BIGINT AS likes_so_far,
       coalesce(p.likes, 0) AS previous_day_likes
FROM daily d LEFT JOIN daily p ON p.track_id = d.track_id AND p.like_date = d.like_date - 1

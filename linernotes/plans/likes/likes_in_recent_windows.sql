SELECT track_id, count(*) FILTER (age_us <= 300000000) AS likes_5m,
       count(*) FILTER (age_us <= 3600000000) AS likes_60m, count(*) AS likes_1440m
FROM aged_like_events
WHERE age_us <= 86400000000
GROUP BY track_id

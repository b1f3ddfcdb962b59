SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY event_id) AS milestone, event_id,
       created_at AS reached_at
FROM track_like_event
QUALIFY regexp_full_match(milestone::VARCHAR, '10+')

WITH marked AS (
    SELECT *, age_us <= 86400000000
              OR row_number() OVER (PARTITION BY track_id ORDER BY created_at DESC, event_id DESC) <= 10 AS kept
    FROM aged_like_events
)
SELECT track_id, count(*) FILTER (kept) AS kept_events, count(*) FILTER (NOT kept) AS archived_events,
       min(created_at) FILTER (kept) AS oldest_kept_at,
       first(event_id ORDER BY created_at, event_id) FILTER (kept) AS oldest_kept_event_id
FROM marked
GROUP BY track_id

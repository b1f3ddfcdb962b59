SELECT like_date, count(*) AS event_count, count(*) FILTER (late > 0) AS late_events,
       count(*) FILTER (late > 300000000) AS over_5m, count(*) FILTER (late > 3600000000) AS over_60m,
       max(late) AS max_late_us
FROM (SELECT like_date, age_us - min(age_us) OVER (ORDER BY event_id) AS late FROM aged_like_events)
GROUP BY like_date

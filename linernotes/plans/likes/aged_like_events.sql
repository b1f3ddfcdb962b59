-- Every event with the microseconds between it and the latest one, and with its UTC hour and date.
SELECT *, max(epoch_us(created_at)) OVER () - epoch_us(created_at) AS age_us,
       timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start,
       timezone('UTC', created_at)::DATE AS like_date
FROM track_like_event

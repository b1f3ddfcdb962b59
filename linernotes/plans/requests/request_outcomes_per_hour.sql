SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       if(status = 'unknown_endpoint', 'other', v.endpoint) AS endpoint, status,
       count(DISTINCT request_id) AS requests, count(*) AS deliveries
FROM api_request JOIN validate_api_requests v USING (request_id)
GROUP BY ALL

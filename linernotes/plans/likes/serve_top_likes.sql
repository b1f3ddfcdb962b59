WITH counts AS (
    SELECT window_minutes, track_id, count(*) AS inc_count
    FROM (SELECT DISTINCT window_minutes FROM accepted_requests WHERE endpoint = 'top_likes')
    JOIN aged_like_events ON age_us <= window_minutes::BIGINT * 60000000
    GROUP BY window_minutes, track_id
), charts AS (
    SELECT window_minutes, track_id, inc_count, title, artist_names,
           (row_number() OVER (PARTITION BY window_minutes ORDER BY inc_count DESC, track_id))::INT AS rank_no
    FROM counts JOIN track USING (track_id) LEFT JOIN track_artist_names USING (track_id)
)
SELECT request_id, rank_no, charts.track_id, inc_count, title, artist_names
FROM accepted_requests JOIN charts USING (window_minutes)
WHERE endpoint = 'top_likes' AND rank_no <= top_limit

SELECT hour_start, artist_id, artist_name, count(*) AS likes, max(e.created_at) AS last_like_at
FROM aged_like_events e JOIN valid_credits USING (track_id) JOIN artist USING (artist_id)
GROUP BY hour_start, artist_id, artist_name

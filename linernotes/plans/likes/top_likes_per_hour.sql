SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, track_id))::INT AS rank_no,
       track_id, count(*) AS inc_count, title, artist_names
FROM aged_like_events JOIN track USING (track_id) LEFT JOIN track_artist_names USING (track_id)
GROUP BY hour_start, track_id, title, artist_names
QUALIFY rank_no <= 10

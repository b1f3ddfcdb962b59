SELECT (row_number() OVER (ORDER BY likes_60m DESC, track_id))::INT AS rank_no, track_id, likes_60m AS inc_count,
       title, artist_names
FROM likes_in_recent_windows JOIN track USING (track_id) LEFT JOIN track_artist_names USING (track_id)
WHERE likes_60m > 0
QUALIFY rank_no <= 10

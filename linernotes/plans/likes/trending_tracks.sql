SELECT track_id, title, likes_60m AS recent_likes, likes_1440m - likes_60m AS earlier_likes,
       recent_likes - earlier_likes / 23 AS excess,
       row_number() OVER (ORDER BY 23 * recent_likes - earlier_likes DESC, track_id) AS rank_no
FROM likes_in_recent_windows JOIN track USING (track_id)
WHERE likes_60m > 0

WITH liked AS (
    SELECT *, count(*) OVER (PARTITION BY like_date) AS day_likes FROM aged_like_events SEMI JOIN track USING (track_id)
)
SELECT like_date, (row_number() OVER (PARTITION BY like_date ORDER BY count(*) DESC, artist_id))::INT AS rank_no,
       artist_id, artist_name, count(*) AS likes, count(DISTINCT track_id) AS liked_tracks,
       count(*) / day_likes AS like_share
FROM liked JOIN track_artist USING (track_id) JOIN artist USING (artist_id)
GROUP BY like_date, day_likes, artist_id, artist_name
QUALIFY rank_no <= 10

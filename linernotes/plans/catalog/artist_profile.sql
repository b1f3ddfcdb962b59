WITH credited AS (
    SELECT artist_id, track_id, genre, likes, count(*) OVER (PARTITION BY artist_id, genre) AS genre_tracks
    FROM track_artist JOIN tracks_with_likes USING (track_id)
)
SELECT artist_id, artist_name, count(track_id) AS track_count,
       first(genre ORDER BY genre_tracks DESC, genre) FILTER (genre IS NOT NULL) AS main_genre,
       coalesce(sum(c.likes), 0)::BIGINT AS likes,
       first(track_id ORDER BY c.likes DESC, track_id) FILTER (c.likes > 0) AS top_track_id
FROM artist LEFT JOIN credited c USING (artist_id)
GROUP BY artist_id, artist_name

SELECT a.album_id, album_name, release_year, count(track_id) AS track_count,
       count(*) FILTER (explicit) AS explicit_tracks, sum(duration_ms)::BIGINT AS total_duration_ms,
       avg(popularity) AS avg_popularity,
       (SELECT count(*) FROM album_artist l JOIN artist USING (artist_id)
        WHERE l.album_id = a.album_id) AS artist_count,
       coalesce(sum(likes), 0)::BIGINT AS likes
FROM album a LEFT JOIN tracks_with_likes t ON t.album_id = a.album_id
GROUP BY a.album_id, album_name, release_year

WITH by_track AS (
    SELECT album_id, artist_id, count(*) AS tracks FROM track_artist JOIN track USING (track_id) GROUP BY ALL
), disputed AS (
    SELECT album_id, artist_id, 'missing_link' AS finding, tracks AS credited_tracks
    FROM by_track ANTI JOIN album_artist USING (album_id, artist_id)
    UNION ALL
    SELECT album_id, artist_id, 'unsupported_link', 0 FROM album_artist ANTI JOIN by_track USING (album_id, artist_id)
)
SELECT * FROM disputed SEMI JOIN album USING (album_id) SEMI JOIN artist USING (artist_id)

WITH album_links AS (SELECT * FROM album_artist SEMI JOIN album USING (album_id) SEMI JOIN artist USING (artist_id))
SELECT 'artist_without_tracks' AS finding, artist_id AS entity_id FROM artist ANTI JOIN valid_credits USING (artist_id)
UNION ALL SELECT 'artist_without_albums', artist_id FROM artist ANTI JOIN album_links USING (artist_id)
UNION ALL SELECT 'album_without_tracks', album_id FROM album ANTI JOIN track USING (album_id)
UNION ALL SELECT 'album_without_artists', album_id FROM album ANTI JOIN album_links USING (album_id)
UNION ALL SELECT 'track_without_artists', track_id FROM track ANTI JOIN valid_credits USING (track_id)
UNION ALL SELECT 'track_without_audio', track_id FROM track ANTI JOIN audio_feature USING (track_id)

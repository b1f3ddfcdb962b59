WITH artists AS (SELECT artist_id FROM artist SEMI JOIN delete_request USING (artist_id)),
     albums AS (SELECT album_id FROM album SEMI JOIN delete_request USING (album_id)),
     tracks AS (SELECT track_id FROM track SEMI JOIN delete_request USING (track_id)),
removed(table_name, row_key) AS (
    SELECT 'artist', artist_id::VARCHAR FROM artists
    UNION ALL SELECT 'album', album_id::VARCHAR FROM albums
    UNION ALL SELECT 'track', track_id::VARCHAR FROM tracks
    UNION ALL SELECT 'album_artist', concat(album_id, '|', artist_id) FROM album_artist
              WHERE album_id IN (FROM albums) OR artist_id IN (FROM artists)
    UNION ALL SELECT 'track_artist', concat(track_id, '|', artist_id) FROM track_artist
              WHERE track_id IN (FROM tracks) OR artist_id IN (FROM artists)
    UNION ALL SELECT 'track_lyrics', track_id::VARCHAR FROM track_lyrics JOIN tracks USING (track_id)
    UNION ALL SELECT 'audio_feature', track_id::VARCHAR FROM audio_feature JOIN tracks USING (track_id)
    UNION ALL SELECT 'track_like_event', event_id::VARCHAR FROM track_like_event JOIN tracks USING (track_id)
    UNION ALL SELECT 'track_like_counter', track_id::VARCHAR FROM track_like_counter JOIN tracks USING (track_id)
)
SELECT *, 'deleted' AS effect FROM removed
UNION ALL
SELECT 'track', track_id::VARCHAR, 'album_cleared'
FROM track JOIN albums USING (album_id) ANTI JOIN tracks USING (track_id)

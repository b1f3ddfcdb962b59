-- The ids that a load gives out: in first-seen order, above every id that any stored row mentions.
WITH used AS (
    SELECT 'artist' AS entity, artist_id AS id FROM artist
    UNION ALL SELECT 'artist', artist_id FROM album_artist
    UNION ALL SELECT 'artist', artist_id FROM track_artist
    UNION ALL SELECT 'album', album_id FROM album
    UNION ALL SELECT 'album', album_id FROM album_artist
    UNION ALL SELECT 'album', album_id FROM track
    UNION ALL SELECT 'track', track_id FROM track
    UNION ALL SELECT 'track', track_id FROM track_artist
    UNION ALL SELECT 'track', track_id FROM track_lyrics
    UNION ALL SELECT 'track', track_id FROM audio_feature
    UNION ALL SELECT 'track', track_id FROM track_like_event
    UNION ALL SELECT 'track', track_id FROM track_like_counter
)
SELECT entity, natural_key, greatest(last_id, 0) + row_number() OVER (PARTITION BY entity ORDER BY new_id) AS id
FROM assign_surrogate_ids LEFT JOIN (SELECT entity, max(id) AS last_id FROM used GROUP BY entity) USING (entity)

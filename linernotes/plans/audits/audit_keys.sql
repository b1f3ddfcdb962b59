WITH keyed(table_name, key_name, occurrences) AS (
    SELECT 'artist', 'artist_id', map_values(histogram(artist_id)) FROM artist
    UNION ALL SELECT 'artist', 'name_key', map_values(histogram(name_key)) FROM artist
    UNION ALL SELECT 'album', 'album_id', map_values(histogram(album_id)) FROM album
    UNION ALL SELECT 'album', 'album_key', map_values(histogram(album_key)) FROM album
    UNION ALL SELECT 'track', 'track_id', map_values(histogram(track_id)) FROM track
    UNION ALL SELECT 'track', 'track_hash', map_values(histogram(track_hash)) FROM track
    UNION ALL SELECT 'track_lyrics', 'track_id', map_values(histogram(track_id)) FROM track_lyrics
    UNION ALL SELECT 'audio_feature', 'track_id', map_values(histogram(track_id)) FROM audio_feature
    UNION ALL SELECT 'track_like_counter', 'track_id', map_values(histogram(track_id)) FROM track_like_counter
    UNION ALL SELECT 'track_like_event', 'event_id', map_values(histogram(event_id)) FROM track_like_event
    UNION ALL SELECT 'api_request', 'request_id', map_values(histogram(request_id)) FROM api_request
    UNION ALL SELECT 'delete_request', 'delete_id', map_values(histogram(delete_id)) FROM delete_request
    UNION ALL SELECT 'album_artist', 'pair', map_values(histogram(concat(album_id, '|', artist_id))) FROM album_artist
    UNION ALL SELECT 'track_artist', 'pair', map_values(histogram(concat(track_id, '|', artist_id))) FROM track_artist
)
SELECT table_name, key_name, coalesce(list_sum(occurrences), 0)::BIGINT AS row_count,
       coalesce(len(occurrences), 0) AS distinct_keys,
       coalesce(len([n FOR n IN occurrences IF n > 1]), 0) AS repeated_keys,
       coalesce(list_max(occurrences), 0)::BIGINT AS largest_group
FROM keyed

SELECT table_name, slice_label, count(*) AS row_count
FROM (
    SELECT 'album' AS table_name, coalesce(release_year::VARCHAR, 'undated') AS slice_label FROM album
    UNION ALL SELECT 'track_like_event', like_date::VARCHAR FROM aged_like_events
    UNION ALL SELECT 'artist', 'all' FROM artist
    UNION ALL SELECT 'album_artist', 'all' FROM album_artist
    UNION ALL SELECT 'track', 'all' FROM track
    UNION ALL SELECT 'track_artist', 'all' FROM track_artist
    UNION ALL SELECT 'track_lyrics', 'all' FROM track_lyrics
    UNION ALL SELECT 'audio_feature', 'all' FROM audio_feature
    UNION ALL SELECT 'track_like_counter', 'all' FROM track_like_counter
)
GROUP BY table_name, slice_label

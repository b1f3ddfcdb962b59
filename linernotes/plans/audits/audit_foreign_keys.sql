WITH used(table_name, column_name, ids) AS (
    SELECT 'album_artist', 'album_id', list(album_id) FROM album_artist
    UNION ALL SELECT 'album_artist', 'artist_id', list(artist_id) FROM album_artist
    UNION ALL SELECT 'track', 'album_id', list(album_id) FROM track
    UNION ALL SELECT 'track_artist', 'track_id', list(track_id) FROM track_artist
    UNION ALL SELECT 'track_artist', 'artist_id', list(artist_id) FROM track_artist
    UNION ALL SELECT 'track_lyrics', 'track_id', list(track_id) FROM track_lyrics
    UNION ALL SELECT 'audio_feature', 'track_id', list(track_id) FROM audio_feature
    UNION ALL SELECT 'track_like_event', 'track_id', list(track_id) FROM track_like_event
    UNION ALL SELECT 'track_like_counter', 'track_id', list(track_id) FROM track_like_counter
), parents(column_name, id) AS (
    SELECT 'artist_id', artist_id FROM artist
    UNION ALL SELECT 'album_id', album_id FROM album
    UNION ALL SELECT 'track_id', track_id FROM track
), judged AS (
    SELECT table_name, column_name, child.id, if(parents.id IS NULL, child.id, NULL) AS orphan
    FROM (SELECT table_name, column_name, unnest(coalesce(ids, [NULL])) AS id FROM used) child
    LEFT JOIN parents USING (column_name, id)
)
SELECT table_name, column_name, count(id) AS checked_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_ids, min(orphan) AS lowest_orphan_id
FROM judged
GROUP BY table_name, column_name

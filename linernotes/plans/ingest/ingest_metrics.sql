WITH credits AS (
    SELECT album_key, track_hash, name_key FROM feed_records JOIN split_artist_credits USING (line_no)
), offers(table_name, offered_key, outcome) AS (
    SELECT 'artist', [name_key], if(is_new, 'inserted', 'unchanged') FROM credits JOIN merge_artists USING (name_key)
    UNION ALL
    SELECT 'album', [album_key], if(is_new, 'inserted', 'unchanged')
    FROM feed_records JOIN merge_albums USING (album_key)
    UNION ALL
    SELECT 'album_artist', [album_key, name_key], if(is_new, 'inserted', 'unchanged')
    FROM credits JOIN merge_album_artists USING (album_key, name_key)
    UNION ALL
    SELECT 'track_artist', [track_hash, name_key], if(is_new, 'inserted', 'unchanged')
    FROM credits JOIN merge_track_artists USING (track_hash, name_key)
    UNION ALL
    SELECT 'track', [track_hash], outcome FROM feed_records JOIN merge_tracks USING (track_hash)
    UNION ALL
    SELECT 'audio_feature', [track_hash], outcome FROM feed_records JOIN merge_audio_features USING (track_hash)
    UNION ALL
    SELECT 'track_lyrics', [track_hash], outcome FROM feed_records r JOIN merge_lyrics USING (track_hash)
    WHERE r.lyrics IS NOT NULL
), filled AS (
    SELECT unnest(['artist', 'album', 'album_artist', 'track', 'track_artist', 'track_lyrics', 'audio_feature'])
           AS table_name
)
SELECT table_name, count(outcome) AS offered_rows,
       count(DISTINCT offered_key) FILTER (outcome = 'inserted') AS inserted_rows,
       count(DISTINCT offered_key) FILTER (outcome = 'updated') AS updated_rows,
       count(DISTINCT offered_key) FILTER (outcome = 'unchanged') AS unchanged_rows
FROM filled LEFT JOIN offers USING (table_name)
GROUP BY table_name

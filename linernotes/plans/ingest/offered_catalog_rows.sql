-- Every catalogue row that a record offers or that is stored (line_no null), named by its natural keys.
-- Its cells are the columns that a feed overwrites, as text. An album is named by its key, or by its id if it dangles.
WITH tracks AS (
    SELECT line_no, track_hash, album_key, duration_ms, duration_str, emotion, explicit, genre, popularity, title
    FROM feed_records
    UNION ALL
    SELECT NULL, track_hash, coalesce(album_key, '#' || album_id), duration_ms, duration_str, emotion, explicit, genre,
           popularity, title
    FROM track LEFT JOIN album USING (album_id)
), audio AS (
    SELECT * FROM feed_records
    UNION ALL BY NAME
    SELECT a.*, track_hash FROM audio_feature a JOIN track USING (track_id)
), texts AS (
    SELECT line_no, track_hash, lyrics FROM feed_records WHERE lyrics IS NOT NULL
    UNION ALL
    SELECT NULL, track_hash, lyrics FROM track_lyrics JOIN track USING (track_id)
), credits AS (
    SELECT line_no, album_key, track_hash, name_key FROM feed_records JOIN split_artist_credits USING (line_no)
)
SELECT line_no, 'track' AS table_name, track_hash AS row_key,
       [['album_id', album_key], ['duration_ms', duration_ms::VARCHAR], ['duration_str', duration_str],
        ['emotion', emotion], ['explicit', explicit::VARCHAR], ['genre', genre], ['popularity', popularity::VARCHAR],
        ['title', title]] AS cells
FROM tracks
UNION ALL
SELECT line_no, 'audio_feature', track_hash,
       [['tempo', if(tempo = 0, 0, tempo)::VARCHAR], ['loudness', if(loudness = 0, 0, loudness)::VARCHAR],
        ['energy', energy::VARCHAR], ['danceability', danceability::VARCHAR], ['positiveness', positiveness::VARCHAR],
        ['speechiness', speechiness::VARCHAR], ['liveness', liveness::VARCHAR], ['acousticness', acousticness::VARCHAR],
        ['instrumentalness', instrumentalness::VARCHAR], ['musical_key', musical_key],
        ['time_signature', time_signature]]
FROM audio
UNION ALL SELECT line_no, 'track_lyrics', track_hash, [['lyrics', lyrics]] FROM texts
UNION ALL SELECT line_no, 'artist', name_key, [] FROM credits
UNION ALL SELECT line_no, 'album', album_key, [] FROM feed_records WHERE album_key IS NOT NULL
UNION ALL SELECT line_no, 'album_artist', album_key || '|' || name_key, [] FROM credits WHERE album_key IS NOT NULL
UNION ALL SELECT line_no, 'track_artist', track_hash || '|' || name_key, [] FROM credits
UNION ALL SELECT NULL, 'artist', name_key, [] FROM artist
UNION ALL SELECT NULL, 'album', album_key, [] FROM album
UNION ALL SELECT NULL, 'album_artist', album_key || '|' || name_key, []
          FROM album_artist JOIN album USING (album_id) JOIN artist USING (artist_id)
UNION ALL SELECT NULL, 'track_artist', track_hash || '|' || name_key, []
          FROM track_artist JOIN track USING (track_id) JOIN artist USING (artist_id)

-- Rows are named by their natural keys here. Stored rows whose ids dangle have none, and are orphaned unless unfit.
WITH artists AS (
    SELECT *, length(artist_name) <= 255 AND length(name_key) <= 255 AS fit FROM merge_artists
), albums AS (
    SELECT *, length(album_name) <= 255 AND length(album_key) <= 300 AS fit FROM merge_albums
), tracks AS (
    SELECT *, (length(title) > 255 OR length(duration_str) > 16 OR length(genre) > 64 OR length(emotion) > 32)
              IS NOT TRUE AS fit
    FROM merge_tracks
), album_links AS (
    SELECT album_id, artist_id FROM album_artist
    UNION
    SELECT album_id, artist_id FROM merge_album_artists JOIN albums USING (album_key) JOIN artists USING (name_key)
), track_links AS (
    SELECT track_id, artist_id FROM track_artist
    UNION
    SELECT track_id, artist_id FROM merge_track_artists JOIN tracks USING (track_hash) JOIN artists USING (name_key)
), texts AS (
    SELECT track_id, lyrics FROM merge_lyrics JOIN tracks USING (track_hash)
    UNION ALL SELECT track_id, lyrics FROM track_lyrics ANTI JOIN track USING (track_id)
), audio AS (
    SELECT track_id, a.* FROM merge_audio_features a JOIN tracks USING (track_hash)
    UNION ALL BY NAME SELECT * FROM audio_feature ANTI JOIN track USING (track_id)
), judged(table_name, fit, has_parents, nulls, chars) AS (
    SELECT 'artist', fit, true, 0, length(artist_name || name_key) FROM artists
    UNION ALL
    SELECT 'album', fit, true, (release_date IS NULL)::INT, length(album_name || album_key) FROM albums
    UNION ALL
    SELECT 'album_artist', true, albums.fit AND artists.fit, 0, 0
    FROM album_links LEFT JOIN albums USING (album_id) LEFT JOIN artists USING (artist_id)
    UNION ALL
    SELECT 'track', t.fit, true,
           5 - list_count([duration_ms, popularity]) - list_count([duration_str, genre, emotion])
           + (a.fit IS NOT TRUE)::INT,
           length(concat(track_hash, title, duration_str, genre, emotion))
    FROM tracks t LEFT JOIN albums a USING (album_key)
    UNION ALL
    SELECT 'track_artist', true, tracks.fit AND artists.fit, 0, 0
    FROM track_links LEFT JOIN tracks USING (track_id) LEFT JOIN artists USING (artist_id)
    UNION ALL
    SELECT 'track_lyrics', true, fit, (lyrics IS NULL)::INT, length(lyrics) FROM texts LEFT JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'audio_feature',
           (length(musical_key) > 16 OR length(time_signature) > 8 OR NOT isfinite(tempo) OR NOT isfinite(loudness))
           IS NOT TRUE,
           fit,
           11 - list_count([musical_key, time_signature]) - list_count([tempo, loudness])
           - list_count([energy, danceability, positiveness, speechiness, liveness, acousticness, instrumentalness]),
           length(concat(musical_key, time_signature))
    FROM audio LEFT JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'track_like_event', true, fit, 0, 0 FROM track_like_event LEFT JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'track_like_counter', true, fit, 0, 0 FROM track_like_counter LEFT JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'artist_album_count_year', true, true, 0, 0
    FROM album_links JOIN albums USING (album_id) JOIN artists USING (artist_id)
    WHERE albums.fit AND artists.fit AND release_date IS NOT NULL
    GROUP BY year(release_date), artist_id
), listed AS (
    SELECT unnest(['artist', 'album', 'album_artist', 'track', 'track_artist', 'track_lyrics', 'audio_feature',
                   'track_like_event', 'track_like_counter', 'artist_album_count_year']) AS table_name
)
SELECT table_name, count(*) FILTER (NOT fit) AS unfit_rows,
       count(*) FILTER (fit AND has_parents IS NOT TRUE) AS orphaned_rows,
       count(*) FILTER (fit AND has_parents) AS exported_rows,
       coalesce(sum(nulls) FILTER (fit AND has_parents), 0)::BIGINT AS null_values,
       coalesce(sum(chars) FILTER (fit AND has_parents), 0)::BIGINT AS text_chars
FROM listed LEFT JOIN judged USING (table_name)
GROUP BY table_name

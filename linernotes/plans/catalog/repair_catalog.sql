WITH artists AS (SELECT artist_id FROM artist), albums AS (SELECT album_id FROM album),
     tracks AS (SELECT track_id FROM track),
removed(table_name, row_key) AS (
    SELECT 'album_artist', concat(album_id, '|', artist_id) FROM album_artist
    WHERE album_id NOT IN (FROM albums) OR artist_id NOT IN (FROM artists)
    UNION SELECT 'track_artist', concat(track_id, '|', artist_id) FROM track_artist
          WHERE track_id NOT IN (FROM tracks) OR artist_id NOT IN (FROM artists)
    UNION SELECT 'track_lyrics', track_id::VARCHAR FROM track_lyrics ANTI JOIN tracks USING (track_id)
    UNION SELECT 'audio_feature', track_id::VARCHAR FROM audio_feature ANTI JOIN tracks USING (track_id)
    UNION SELECT 'track_like_event', event_id::VARCHAR FROM track_like_event ANTI JOIN tracks USING (track_id)
    UNION SELECT 'track_like_counter', track_id::VARCHAR FROM track_like_counter ANTI JOIN tracks USING (track_id)
)
SELECT *, 'removed' AS action, NULL::BIGINT AS old_value, NULL::BIGINT AS new_value FROM removed
UNION ALL
SELECT 'track', track_id::VARCHAR, 'album_cleared', album_id, NULL
FROM track ANTI JOIN albums USING (album_id) WHERE album_id IS NOT NULL
UNION ALL
SELECT 'album', album_id::VARCHAR, 'year_set', release_year, year(release_date)
FROM album WHERE release_year IS DISTINCT FROM year(release_date)
UNION ALL
SELECT DISTINCT 'album_artist', concat(album_id, '|', artist_id), 'link_added', NULL, NULL
FROM track_artist JOIN artists USING (artist_id) JOIN track USING (track_id) JOIN albums USING (album_id)
     ANTI JOIN album_artist USING (album_id, artist_id)
UNION ALL
SELECT 'track_like_counter', track_id::VARCHAR, 'recounted', coalesce(c.like_count, 0), r.like_count
FROM rebuild_like_counters r LEFT JOIN track_like_counter c USING (track_id)
WHERE coalesce(c.like_count, 0) <> r.like_count

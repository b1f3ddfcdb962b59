WITH artists AS (SELECT * FROM artist JOIN folded_stored_names ON spelling = artist_name),
     albums AS (SELECT * FROM album JOIN folded_stored_names ON spelling = album_name),
line_ups AS (
    SELECT track_id, string_agg(folded, ',' ORDER BY folded) AS name_keys
    FROM track_artist JOIN artists USING (artist_id) GROUP BY track_id
), recomputed(entity, entity_id, stored_key, expected_key) AS (
    SELECT 'artist', artist_id, name_key, folded FROM artists
    UNION ALL
    SELECT 'album', album_id, album_key, folded || '|' || coalesce(release_date::VARCHAR, 'null') FROM albums
    UNION ALL
    SELECT 'track', track_id, track_hash,
           sha256(concat(t.folded, '|', albums.folded, '|', release_date, '|', name_keys))
    FROM track JOIN folded_stored_names t ON t.spelling = title
    LEFT JOIN albums USING (album_id) LEFT JOIN line_ups USING (track_id)
)
SELECT * FROM recomputed WHERE stored_key <> expected_key

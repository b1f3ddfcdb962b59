WITH credits AS (
    SELECT line_no, count(DISTINCT name_key) FILTER (artist_id IS NOT NULL) AS known,
           count(DISTINCT name_key) FILTER (artist_id IS NULL) AS not_known
    FROM split_artist_credits LEFT JOIN artist USING (name_key)
    GROUP BY line_no
)
SELECT line_no, track_id, album.album_id,
       CASE WHEN k.album_key IS NULL THEN 'none' WHEN album.album_id IS NULL THEN 'unresolved'
            ELSE 'resolved' END AS album_status,
       coalesce(known, 0)::INT AS known_artists, coalesce(not_known, 0)::INT AS unknown_artists
FROM derive_identity_keys k
LEFT JOIN track USING (track_hash) LEFT JOIN album USING (album_key) LEFT JOIN credits USING (line_no)

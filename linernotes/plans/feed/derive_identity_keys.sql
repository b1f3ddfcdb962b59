SELECT r.line_no, a.folded || '|' || coalesce(release_date::VARCHAR, 'null') AS album_key,
       concat(t.folded, '|', a.folded, '|', release_date, '|', c.name_keys) AS track_key,
       sha256(track_key) AS track_hash
FROM normalize_track_records r
JOIN folded_feed_names t ON t.spelling = r.title
LEFT JOIN folded_feed_names a ON a.spelling = r.album_name
LEFT JOIN (
    SELECT line_no, string_agg(name_key, ',' ORDER BY name_key) AS name_keys
    FROM split_artist_credits GROUP BY line_no
) c ON c.line_no = r.line_no

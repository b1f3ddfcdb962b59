SELECT track_hash, name_key, bool_and(fed) AS is_new
FROM (
    SELECT track_hash, name_key, false AS fed
    FROM track_artist JOIN track USING (track_id) JOIN artist USING (artist_id)
    UNION ALL
    SELECT track_hash, name_key, true FROM feed_records JOIN split_artist_credits USING (line_no)
)
GROUP BY track_hash, name_key

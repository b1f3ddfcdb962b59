SELECT album_key, name_key, bool_and(fed) AS is_new
FROM (
    SELECT album_key, name_key, false AS fed FROM album_artist JOIN album USING (album_id) JOIN artist USING (artist_id)
    UNION ALL
    SELECT album_key, name_key, true FROM feed_records JOIN split_artist_credits USING (line_no)
    WHERE album_key IS NOT NULL
)
GROUP BY album_key, name_key

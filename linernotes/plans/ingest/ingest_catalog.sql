WITH credited AS (
    SELECT track_hash, string_agg(DISTINCT a.artist_name, ', ' ORDER BY a.artist_name) AS artist_names
    FROM feed_records JOIN split_artist_credits USING (line_no) JOIN feed_artists a USING (name_key)
    GROUP BY track_hash
)
SELECT track_hash, row_number() OVER (ORDER BY first_line_no) AS track_id, title, duration_ms, genre, explicit,
       popularity, tempo, energy, a.album_name, a.release_date, artist_names, length(lyrics)::INT AS lyrics_chars
FROM feed_tracks LEFT JOIN feed_albums a USING (album_key) LEFT JOIN credited USING (track_hash)

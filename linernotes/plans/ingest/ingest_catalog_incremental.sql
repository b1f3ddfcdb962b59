WITH credited AS (
    SELECT track_hash, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names
    FROM merge_track_artists JOIN merge_artists USING (name_key)
    GROUP BY track_hash
)
SELECT track_hash, track_id, t.outcome = 'inserted' AS is_new, title, popularity, energy, album_name,
       artist_names, length(lyrics)::INT AS lyrics_chars
FROM merge_tracks t
LEFT JOIN merge_albums USING (album_key) LEFT JOIN credited USING (track_hash)
LEFT JOIN merge_audio_features USING (track_hash) LEFT JOIN merge_lyrics USING (track_hash)

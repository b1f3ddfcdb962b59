-- Each record with its clean values, audio measures and keys.
SELECT n.*, album_key, track_hash, tempo, loudness, energy, danceability, positiveness, speechiness,
       liveness, acousticness, instrumentalness
FROM normalize_track_records n JOIN derive_identity_keys USING (line_no) JOIN decode_track_feed USING (line_no)

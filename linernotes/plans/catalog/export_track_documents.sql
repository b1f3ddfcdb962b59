SELECT track_id, title, duration_ms, genre, explicit, popularity, album_name, release_date, artist_names,
       tempo, energy, musical_key, lyrics, coalesce(like_count, 0) AS like_count
FROM track
LEFT JOIN album USING (album_id) LEFT JOIN track_artist_names USING (track_id)
LEFT JOIN audio_feature USING (track_id) LEFT JOIN track_lyrics USING (track_id)
LEFT JOIN track_like_counter USING (track_id)

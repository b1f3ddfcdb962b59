SELECT track_hash, track_id, c.title, c.duration_ms, c.genre, c.popularity, album_key, artist_names, lyrics_chars
FROM ingest_catalog c JOIN feed_tracks USING (track_hash)

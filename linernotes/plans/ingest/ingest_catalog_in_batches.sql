SELECT release_year, name_key, artist_name, album_count
FROM stream_artist_year_counts JOIN feed_artists USING (name_key)

-- Every year's full ranking of existing artists.
SELECT release_year, artist_id, artist_name, album_count::BIGINT AS album_count,
       row_number() OVER (PARTITION BY release_year ORDER BY album_count DESC, artist_id) AS rank_no
FROM rebuild_artist_year_counts JOIN artist USING (artist_id)

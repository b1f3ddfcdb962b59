-- The names of each track's existing artists.
SELECT track_id, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist_names
FROM track_artist JOIN artist USING (artist_id)
GROUP BY track_id

-- The links between tracks and artists whose ends both exist.
SELECT * FROM track_artist SEMI JOIN track USING (track_id) SEMI JOIN artist USING (artist_id)

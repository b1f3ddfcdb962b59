SELECT track_hash, coalesce(f.lyrics, s.lyrics) AS lyrics,
       CASE WHEN s.track_id IS NULL THEN 'inserted'
            WHEN f.lyrics IS NOT NULL AND f.lyrics IS DISTINCT FROM s.lyrics THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM feed_tracks WHERE lyrics IS NOT NULL) f
FULL JOIN (SELECT * FROM track_lyrics JOIN track USING (track_id)) s USING (track_hash)

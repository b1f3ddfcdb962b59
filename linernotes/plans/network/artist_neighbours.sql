-- Both directions of every collaboration, weighted by its shared tracks.
SELECT a.artist_id AS src, b.artist_id AS dst, count(*) AS weight
FROM valid_credits a JOIN valid_credits b USING (track_id)
WHERE a.artist_id <> b.artist_id
GROUP BY src, dst

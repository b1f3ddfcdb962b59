WITH RECURSIVE candidates AS (
    SELECT track_id, folded, duration_ms::BIGINT AS duration_ms, likes,
           list(DISTINCT artist_id ORDER BY artist_id) AS line_up
    FROM tracks_with_likes JOIN folded_stored_names ON spelling = title JOIN track_artist USING (track_id)
    WHERE duration_ms IS NOT NULL AND folded <> ''
    GROUP BY ALL
), matches AS (
    SELECT a.track_id, b.track_id AS other
    FROM candidates a JOIN candidates b USING (folded, line_up) WHERE abs(a.duration_ms - b.duration_ms) <= 2000
), chained AS (
    SELECT * FROM matches
    UNION SELECT c.track_id, m.other FROM chained c JOIN matches m ON m.track_id = c.other
)
SELECT chained.track_id, min(other) AS canonical_track_id, count(*) AS group_size, sum(likes)::BIGINT AS group_likes
FROM chained JOIN candidates ON candidates.track_id = other
GROUP BY chained.track_id
HAVING count(*) > 1

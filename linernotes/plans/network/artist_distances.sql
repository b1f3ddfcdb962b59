WITH RECURSIVE best_connected AS (
    SELECT artist_id FROM artist LEFT JOIN artist_neighbours ON src = artist_id
    GROUP BY artist_id ORDER BY count(dst) DESC, artist_id LIMIT 1
), paths(artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    SELECT artist_id, 0, NULL::BIGINT FROM best_connected
    UNION ALL
    SELECT dst, hops + 1, min(src)
    FROM paths JOIN artist_neighbours ON src = artist_id
    WHERE dst NOT IN (SELECT artist_id FROM recurring.paths)
    GROUP BY dst, hops
)
SELECT artist_id, hops, via_artist_id FROM artist LEFT JOIN paths USING (artist_id)

WITH RECURSIVE on_albums AS (SELECT * FROM album_artist SEMI JOIN album USING (album_id)),
duplicates AS (
    SELECT artist_a, artist_b FROM artist_alias_candidates
    WHERE NOT EXISTS (FROM artist_neighbours WHERE src = artist_a AND dst = artist_b)
      AND (EXISTS (FROM artist_neighbours a JOIN artist_neighbours b USING (dst)
                   WHERE a.src = artist_a AND b.src = artist_b)
           OR EXISTS (FROM on_albums a JOIN on_albums b USING (album_id)
                      WHERE a.artist_id = artist_a AND b.artist_id = artist_b))
), both_ways(one, other) AS (
    SELECT artist_a, artist_b FROM duplicates UNION ALL SELECT artist_b, artist_a FROM duplicates
), reached(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM artist
    UNION SELECT other, origin FROM reached JOIN both_ways ON one = artist_id
), fates AS (
    SELECT artist_id, min(origin) AS survivor_id FROM reached GROUP BY artist_id
)
SELECT f.artist_id, f.survivor_id, artist_name AS survivor_name,
       (SELECT count(DISTINCT album_id) FROM fates JOIN album_artist USING (artist_id) JOIN album USING (album_id)
        WHERE survivor_id = f.survivor_id AND release_year IS NOT NULL) AS album_count,
       (SELECT count(DISTINCT track_id) FROM fates JOIN track_artist USING (artist_id) JOIN track USING (track_id)
        WHERE survivor_id = f.survivor_id) AS track_count
FROM fates f JOIN artist a ON a.artist_id = f.survivor_id

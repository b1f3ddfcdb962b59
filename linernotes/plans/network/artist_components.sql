WITH RECURSIVE reached(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM artist
    UNION SELECT dst, origin FROM reached JOIN artist_neighbours ON src = artist_id WHERE origin < dst
)
SELECT artist_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY artist_id

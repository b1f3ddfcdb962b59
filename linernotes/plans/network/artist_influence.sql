WITH RECURSIVE nodes AS (
    SELECT src, count(*) AS collaborators, sum(weight) AS strength, count(*) OVER () AS n
    FROM artist_neighbours GROUP BY src
), scores(iteration, src, score) AS (
    SELECT 0, src, 1::DOUBLE / n FROM nodes
    UNION ALL
    SELECT iteration + 1, dst, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * weight / strength)
    FROM scores JOIN artist_neighbours USING (src) JOIN nodes USING (src)
    WHERE iteration < 20
    GROUP BY iteration, dst, n
)
SELECT src AS artist_id, collaborators, score AS influence FROM scores JOIN nodes USING (src) WHERE iteration = 20

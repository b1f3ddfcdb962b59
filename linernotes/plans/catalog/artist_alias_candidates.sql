-- DuckDB's levenshtein counts bytes, so the edit is spelled out in characters.
WITH shortened AS (
    SELECT artist_id, artist_name, name_key, place, name_key[:place - 1] || name_key[place + 1:] AS rest
    FROM artist, unnest(generate_series(1, length(name_key))) AS places(place)
    WHERE length(name_key) >= 5
), pairs AS (
    SELECT a.artist_id AS one, b.artist_id AS other, 'replace' AS edit_kind
    FROM shortened a JOIN shortened b USING (place, rest) WHERE a.name_key < b.name_key
    UNION
    SELECT a.artist_id, b.artist_id, 'insert' FROM shortened a JOIN shortened b ON a.rest = b.name_key
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, a.artist_name AS name_a, b.artist_name AS name_b, edit_kind
FROM pairs JOIN artist a ON a.artist_id = least(one, other) JOIN artist b ON b.artist_id = greatest(one, other)

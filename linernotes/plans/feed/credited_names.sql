-- The pieces of each record's artist list.
WITH lists AS (
    SELECT line_no,
           list_filter([regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                        FOR piece IN string_split(artists, ',')], lambda piece: piece <> '') AS pieces
    FROM decode_track_feed
)
SELECT line_no, generate_subscripts(pieces, 1)::INT AS credit_no, unnest(pieces) AS artist_name
FROM lists

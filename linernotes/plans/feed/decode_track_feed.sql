WITH records AS (
    SELECT line_no, object,
           [try_cast(v AS DOUBLE) FOR v IN numbers[:2]] AS floats,
           [try_cast(trunc(try_cast(v AS DOUBLE)) AS INT) FOR v IN numbers[3:]] AS integers
    FROM feed_lines
    WHERE verdict = 'record'
)
SELECT line_no, object->>'/Artist(s)' AS artists, object->>'/song' AS song, object->>'/text' AS lyrics,
       object->>'/Length' AS length_text, object->>'/emotion' AS emotion, object->>'/Genre' AS genre,
       object->>'/Album' AS album, object->>'/Release Date' AS release_text, object->>'/Key' AS musical_key,
       object->>'/Time signature' AS time_signature, object->>'/Explicit' AS explicit_text,
       floats[1] AS tempo, floats[2] AS loudness, integers[1] AS popularity, integers[2] AS energy,
       integers[3] AS danceability, integers[4] AS positiveness, integers[5] AS speechiness,
       integers[6] AS liveness, integers[7] AS acousticness, integers[8] AS instrumentalness
FROM records

-- Every feed line with its verdict and, if it is a JSON object, that object.
WITH parsed AS (
    -- DuckDB tolerates trailing commas and NaN, so the text outside strings is checked as well.
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'),
                                           '(?i),\s*[\]}]|nan|inf')
                   THEN raw_line END AS object
    FROM track_feed
), fields AS (
    SELECT *,
           json_type(object, ['/Artist(s)', '/song', '/text', '/Length', '/emotion', '/Genre', '/Album',
                              '/Release Date', '/Key', '/Time signature', '/Explicit']) AS text_types,
           [regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR v IN json_extract_string(object, [
                '/Tempo', '/Loudness (db)', '/Popularity', '/Energy', '/Danceability', '/Positiveness',
                '/Speechiness', '/Liveness', '/Acousticness', '/Instrumentalness'])] AS numbers
    FROM parsed
)
SELECT line_no, file_no, raw_line, object, numbers,
       CASE WHEN regexp_full_match(raw_line, '[\x00-\x20]*') THEN 'blank'
            WHEN object IS NULL THEN 'bad_json'
            WHEN list_has_any(text_types, ['ARRAY', 'OBJECT'])
              OR len([v FOR v IN numbers IF NOT regexp_full_match(v, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')]) > 0
              OR len([v FOR v IN numbers[3:]
                      IF trunc(try_cast(v AS DOUBLE)) NOT BETWEEN -2147483648 AND 2147483647]) > 0
            THEN 'bad_value'
            ELSE 'record' END AS verdict
FROM fields

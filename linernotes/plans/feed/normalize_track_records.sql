WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(release_text, '\d{4}-\d\d-\d\d') AND release_text NOT LIKE '0000%'
                THEN try_cast(release_text AS DATE) END AS release_date,
           [try_cast(regexp_extract(part, '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INT)::BIGINT
            FOR part IN string_split(rtrim(length_text, ':'), ':')] AS parts
    FROM cleaned_fields
)
SELECT line_no, coalesce(song, '') AS title, album AS album_name, release_date,
       year(release_date)::INT AS release_year, length_text AS duration_str,
       CASE WHEN len(parts) = 2 AND parts[1] >= 0 AND parts[2] BETWEEN 0 AND 59
            THEN try_cast((parts[1] * 60 + parts[2]) * 1000 AS INT) END AS duration_ms,
       genre, emotion, coalesce(lower(explicit_text) = 'yes', false) AS explicit, popularity,
       musical_key, time_signature, lyrics
FROM parsed

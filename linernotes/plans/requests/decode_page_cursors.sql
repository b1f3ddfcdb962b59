WITH paged AS (
    SELECT DISTINCT request_id, endpoint = 'artist_stats' AS ranking, page_cursor, rtrim(page_cursor, '=') AS bare
    FROM api_request WHERE endpoint IN ('artist_stats', 'artist_albums')
), texts AS (
    SELECT *, CASE WHEN regexp_full_match(page_cursor, '([\w-]{4})*([\w-]{2}(==)?|[\w-]{3}=?)?')
                   THEN try(decode(from_base64(translate(bare, '-_', '+/') || repeat('=', (4 - length(bare) % 4) % 4))))
              END AS sent,
           if(ranking, '"(albumCount|artistId)"', '"(releaseYear|albumId)"') || '\s*:\s*(null|-?(0|[1-9]\d*))' AS member
    FROM paged
), objects AS (
    SELECT *, CASE WHEN regexp_full_match(sent, '\s*\{\s*(' || member || '(\s*,\s*' || member || ')*)?\s*\}\s*')
                   THEN sent END AS object
    FROM texts
), fields AS (
    SELECT *, try_cast(coalesce(object->>'albumCount', '0') AS BIGINT) AS sent_count,
           try_cast(coalesce(object->>'artistId', object->>'albumId', '0') AS BIGINT) AS sent_id,
           object IS NOT NULL AND sent_count IS NOT NULL AND sent_id IS NOT NULL
               AND try_cast(coalesce(object->>'releaseYear', '0') AS INT) IS NOT NULL AS sound
    FROM objects
)
SELECT request_id,
       CASE WHEN regexp_full_match(coalesce(page_cursor, ''), '\s*') THEN 'none' WHEN sound THEN 'ok' ELSE 'bad'
       END AS cursor_state,
       CASE WHEN sound AND ranking THEN sent_count END AS cursor_count,
       CASE WHEN sound THEN try_cast(object->>'releaseYear' AS INT) END AS cursor_year,
       CASE WHEN sound THEN sent_id END AS cursor_id
FROM fields

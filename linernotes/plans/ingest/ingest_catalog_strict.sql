WITH files AS (
    SELECT file_no, min(line_no) FILTER (verdict LIKE 'bad%') AS first_bad_line_no,
           count(*) FILTER (verdict = 'record') AS records
    FROM feed_lines GROUP BY file_no
), loaded AS (
    SELECT file_no, album_key, track_hash, name_key
    FROM derive_identity_keys JOIN track_feed USING (line_no) JOIN files USING (file_no)
    LEFT JOIN split_artist_credits USING (line_no)
    WHERE first_bad_line_no IS NULL
), firsts AS (
    SELECT kind, min(file_no) AS file_no
    FROM (UNPIVOT loaded ON name_key, album_key, track_hash INTO NAME kind VALUE natural_key)
    GROUP BY kind, natural_key
)
SELECT file_no, if(first_bad_line_no IS NULL, 'loaded', 'failed') AS status, first_bad_line_no,
       if(first_bad_line_no IS NULL, records, 0) AS records_loaded,
       count(*) FILTER (kind = 'name_key') AS new_artists, count(*) FILTER (kind = 'album_key') AS new_albums,
       count(*) FILTER (kind = 'track_hash') AS new_tracks
FROM files LEFT JOIN firsts USING (file_no)
GROUP BY file_no, first_bad_line_no, records

WITH halves AS (
    SELECT file_no, 2 * row_number() OVER (ORDER BY file_no) <= count(*) OVER () + 1 AS is_earlier
    FROM (SELECT DISTINCT file_no FROM track_feed)
), loaded AS (
    SELECT line_no, unnest(if(is_earlier, [1, 3], [2])) AS load_no FROM track_feed JOIN halves USING (file_no)
), states AS (
    SELECT load_no, table_name, row_key, last(cells ORDER BY file_no, line_no) AS cells
    FROM (
        SELECT * FROM offered_catalog_rows
        UNION ALL SELECT line_no, 'quarantine', line_no::VARCHAR, [] FROM quarantine_feed_lines
    )
    LEFT JOIN loaded USING (line_no) LEFT JOIN track_feed USING (line_no)
    GROUP BY load_no, table_name, row_key
), steps AS (
    SELECT *, lag(cells) OVER (PARTITION BY table_name, row_key ORDER BY load_no NULLS FIRST) AS earlier FROM states
), held(table_name, stored_rows) AS (
    SELECT 'artist', count(*) FROM artist
    UNION ALL SELECT 'album', count(*) FROM album
    UNION ALL SELECT 'album_artist', count(DISTINCT (album_id, artist_id)) FROM album_artist
    UNION ALL SELECT 'track', count(*) FROM track
    UNION ALL SELECT 'track_artist', count(DISTINCT (track_id, artist_id)) FROM track_artist
    UNION ALL SELECT 'track_lyrics', count(*) FROM track_lyrics
    UNION ALL SELECT 'audio_feature', count(*) FROM audio_feature
    UNION ALL SELECT 'quarantine', 0
), counted AS (
    SELECT load_no, table_name, stored_rows, count(row_key) FILTER (earlier IS NULL) AS inserted_rows,
           count(earlier) FILTER (cells IS DISTINCT FROM earlier) AS updated_rows
    FROM (SELECT *, unnest([1, 2, 3]) AS load_no FROM held) LEFT JOIN steps USING (load_no, table_name)
    GROUP BY load_no, table_name, stored_rows
)
SELECT load_no, table_name, inserted_rows, updated_rows,
       (stored_rows + sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS total_rows
FROM counted

WITH fields AS (
    SELECT file_no,
           unnest(['title', 'album_name', 'release_date', 'duration_ms', 'genre', 'emotion', 'lyrics',
                   'popularity']) AS field_name,
           unnest([c.song, c.album, c.release_text, c.length_text, c.genre, c.emotion, c.lyrics,
                   c.popularity::VARCHAR]) AS sent,
           unnest([c.song, n.album_name, n.release_date::VARCHAR, n.duration_ms::VARCHAR, n.genre, n.emotion,
                   n.lyrics, n.popularity::VARCHAR]) AS kept
    FROM normalize_track_records n JOIN cleaned_fields c USING (line_no) JOIN track_feed USING (line_no)
)
SELECT file_no, field_name, count(*) AS record_count, count(*) - count(sent) AS missing_rows,
       count(sent) - count(kept) AS unparsed_rows, count(DISTINCT kept) AS distinct_values
FROM fields
GROUP BY file_no, field_name

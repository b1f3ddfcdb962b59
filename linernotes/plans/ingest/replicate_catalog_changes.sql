WITH states AS (
    SELECT file_no, table_name, row_key, last(cells ORDER BY line_no) AS cells
    FROM offered_catalog_rows LEFT JOIN track_feed USING (line_no)
    GROUP BY file_no, table_name, row_key
), steps AS (
    SELECT *, lag(cells) OVER (PARTITION BY table_name, row_key ORDER BY file_no NULLS FIRST) AS earlier FROM states
)
SELECT file_no, table_name, row_key, if(earlier IS NULL, 'insert', 'update') AS operation,
       CASE WHEN earlier IS NOT NULL THEN array_to_string(
           list_sort([cell[1] FOR cell, nth IN cells IF cell[2] IS DISTINCT FROM earlier[nth][2]]), ','
       ) END AS changed_columns,
       lag(file_no) OVER (PARTITION BY table_name, row_key ORDER BY file_no) AS previous_file_no
FROM steps
WHERE file_no IS NOT NULL AND cells IS DISTINCT FROM earlier

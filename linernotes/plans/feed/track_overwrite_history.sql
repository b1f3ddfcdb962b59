WITH compared AS (
    SELECT *, struct_pack(title, duration_ms, genre, emotion, explicit, popularity) AS held,
           held IS DISTINCT FROM lag(held) OVER (PARTITION BY track_hash ORDER BY line_no) AS changed
    FROM feed_records
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY track_hash ORDER BY line_no)::INT AS version_no FROM compared
)
SELECT track_hash, version_no, min(line_no) AS from_line_no,
       lead(min(line_no)) OVER (PARTITION BY track_hash ORDER BY version_no) AS to_line_no,
       count(*) AS record_count, title, duration_ms, genre, emotion, explicit, popularity
FROM numbered
GROUP BY track_hash, version_no, title, duration_ms, genre, emotion, explicit, popularity

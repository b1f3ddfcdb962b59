WITH tagged AS (
    SELECT DISTINCT track_id, title, likes_1440m AS inc_count,
           translate(trim(unnest(string_split(genre, ',')), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS genre_tag
    FROM likes_in_recent_windows JOIN track USING (track_id)
)
SELECT genre_tag, (row_number() OVER (PARTITION BY genre_tag ORDER BY inc_count DESC, track_id))::INT AS rank_no,
       track_id, title, inc_count
FROM tagged
WHERE genre_tag <> ''
QUALIFY rank_no <= 10

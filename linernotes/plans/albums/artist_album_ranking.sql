WITH totals AS (
    SELECT artist_id, artist_name, sum(album_count)::BIGINT AS album_count
    FROM yearly_artist_ranking GROUP BY artist_id, artist_name
)
SELECT *, row_number() OVER (ORDER BY album_count DESC, artist_id) AS rank_no, (rank_no - 1) // 20 + 1 AS page_no
FROM totals

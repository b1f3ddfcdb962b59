SELECT artist_id, release_year, album_count, (sum(album_count) OVER career)::BIGINT AS albums_so_far,
       rank_no AS year_rank, release_year - lag(release_year) OVER career AS years_since_previous,
       lag(rank_no) OVER career AS previous_rank
FROM yearly_artist_ranking
WINDOW career AS (PARTITION BY artist_id ORDER BY release_year)

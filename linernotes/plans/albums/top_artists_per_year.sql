SELECT release_year, rank_no::INT AS rank_no, artist_id, artist_name, album_count,
       (SELECT count(*) FROM album WHERE album.release_year = r.release_year) AS total_albums
FROM yearly_artist_ranking r
WHERE rank_no <= 20

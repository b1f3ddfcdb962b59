WITH albums AS (
    SELECT unnest([coalesce(release_year::VARCHAR, 'undated'), 'all']) AS year_label,
           album_id NOT IN (SELECT album_id FROM album_artist JOIN artist USING (artist_id)) AS uncredited
    FROM album
)
SELECT year_label, count(uncredited) AS total_albums, count(*) FILTER (uncredited) AS albums_without_artist
FROM albums FULL JOIN (VALUES ('undated'), ('all')) fixed(year_label) USING (year_label)
GROUP BY year_label

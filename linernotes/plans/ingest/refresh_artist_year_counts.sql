SELECT release_year, name_key, (count(*) FILTER (NOT l.is_new))::INT AS old_count, count(*)::INT AS new_count
FROM merge_album_artists l JOIN merge_albums USING (album_key)
WHERE release_year IS NOT NULL
GROUP BY release_year, name_key
HAVING old_count <> new_count

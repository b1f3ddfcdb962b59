SELECT album_key, album_id, album_name, release_date, release_year, false AS is_new FROM album
UNION ALL
SELECT album_key, id, album_name, release_date, release_year, true
FROM feed_albums JOIN ids_of_new_keys ON entity = 'album' AND natural_key = album_key

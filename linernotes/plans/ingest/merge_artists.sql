SELECT name_key, artist_id, artist_name, false AS is_new FROM artist
UNION ALL
SELECT name_key, id, artist_name, true
FROM feed_artists JOIN ids_of_new_keys ON entity = 'artist' AND natural_key = name_key

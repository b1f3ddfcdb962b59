SELECT f.track_hash, coalesce(t.track_id, n.id) AS track_id, f.title, f.duration_ms, f.duration_str, f.genre,
       f.emotion, f.explicit, f.popularity, f.album_key,
       CASE WHEN t.track_id IS NULL THEN 'inserted'
            WHEN (f.title, f.duration_ms, f.duration_str, f.genre, f.emotion, f.explicit, f.popularity, a.album_id)
                 IS DISTINCT FROM
                 (t.title, t.duration_ms, t.duration_str, t.genre, t.emotion, t.explicit, t.popularity, t.album_id)
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM feed_tracks f
LEFT JOIN track t USING (track_hash)
LEFT JOIN merge_albums a USING (album_key)
LEFT JOIN ids_of_new_keys n ON n.entity = 'track' AND n.natural_key = f.track_hash
UNION ALL
SELECT track_hash, track_id, title, duration_ms, duration_str, genre, emotion, explicit, popularity, album_key,
       'unchanged'
FROM track LEFT JOIN album USING (album_id) ANTI JOIN feed_tracks USING (track_hash)

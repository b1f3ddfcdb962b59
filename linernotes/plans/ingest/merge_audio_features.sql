WITH fed AS (
    SELECT track_hash, struct_pack(tempo, loudness, energy, danceability, positiveness, speechiness, liveness,
                                   acousticness, instrumentalness, musical_key, time_signature) AS sent
    FROM feed_tracks
), kept AS (
    SELECT track_hash, struct_pack(tempo, loudness, energy, danceability, positiveness, speechiness, liveness,
                                   acousticness, instrumentalness, musical_key, time_signature) AS held
    FROM audio_feature JOIN track USING (track_id)
)
SELECT track_hash, unnest(coalesce(sent, held)),
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN sent IS NOT NULL AND sent IS DISTINCT FROM held THEN 'updated' ELSE 'unchanged' END AS outcome
FROM fed FULL JOIN kept USING (track_hash)

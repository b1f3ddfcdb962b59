WITH labelled AS (
    SELECT coalesce(genre, '(none)') AS g, coalesce(release_year::VARCHAR, 'undated') AS y, likes, tempo, energy,
           danceability
    FROM tracks_with_likes LEFT JOIN album USING (album_id) LEFT JOIN audio_feature USING (track_id)
), grains AS (
    SELECT *, unnest(['genre_year', 'genre', 'year', 'total']) AS grain, unnest([g, g, 'all', 'all']) AS genre_label,
           unnest([y, 'all', y, 'all']) AS year_label
    FROM labelled
)
SELECT grain, genre_label, year_label, count(*) AS track_count, sum(likes)::BIGINT AS likes,
       avg(tempo) AS avg_tempo, avg(energy) AS avg_energy, avg(danceability) AS avg_danceability
FROM grains
GROUP BY grain, genre_label, year_label

WITH limits(column_name, max_chars) AS (
    VALUES ('artist_name', 255), ('name_key', 255), ('album_name', 255), ('album_key', 300), ('title', 255),
           ('duration_str', 16), ('genre', 64), ('emotion', 32), ('musical_key', 16), ('time_signature', 8)
), texts(origin, column_name, held) AS (
    SELECT 'stored', c, v FROM artist UNPIVOT INCLUDE NULLS (v FOR c IN (artist_name, name_key))
    UNION ALL SELECT 'stored', c, v FROM album UNPIVOT INCLUDE NULLS (v FOR c IN (album_name, album_key))
    UNION ALL SELECT 'stored', c, v FROM track UNPIVOT INCLUDE NULLS (v FOR c IN (title, duration_str, genre, emotion))
    UNION ALL SELECT 'stored', c, v FROM audio_feature UNPIVOT INCLUDE NULLS (v FOR c IN (musical_key, time_signature))
    UNION ALL SELECT 'feed', c, v FROM split_artist_credits UNPIVOT INCLUDE NULLS (v FOR c IN (artist_name, name_key))
    UNION ALL SELECT 'feed', c, v FROM feed_records UNPIVOT INCLUDE NULLS (v FOR c IN (
        album_name, album_key, title, duration_str, genre, emotion, musical_key, time_signature))
)
SELECT origin, column_name, max_chars, count(texts.origin) AS checked_values,
       count(texts.origin) - count(held) AS null_values, count(*) FILTER (length(held) > max_chars) AS too_long,
       max(length(held))::INT AS longest
FROM (SELECT *, unnest(['feed', 'stored']) AS origin FROM limits) LEFT JOIN texts USING (origin, column_name)
GROUP BY origin, column_name, max_chars

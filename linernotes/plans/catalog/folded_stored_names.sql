-- The fold of every stored name. As for the feed's names, NFKC is covered for full-width ASCII only.
WITH spellings AS (
    SELECT artist_name AS spelling FROM artist UNION SELECT album_name FROM album UNION SELECT title FROM track
), narrowed AS (
    SELECT spelling, array_to_string(
        [CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END
         FOR c IN string_split(spelling, '')], '') AS narrow
    FROM spellings
)
SELECT spelling, regexp_replace(lower(nfc_normalize(strip_accents(narrow))), '[^a-z0-9\p{Hangul}]', '', 'g') AS folded
FROM narrowed

-- The fold of every name in the feed. DuckDB lacks NFKC, so of the compatibility forms only full-width
-- ASCII is covered here; the tests check the others against Python's Unicode tables.
WITH spellings AS (
    SELECT artist_name AS spelling FROM credited_names
    UNION SELECT unnest([title, album_name]) FROM normalize_track_records
), narrowed AS (
    SELECT spelling, array_to_string(
        [CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END
         FOR c IN string_split(spelling, '')], '') AS narrow
    FROM spellings
)
SELECT spelling, regexp_replace(lower(nfc_normalize(strip_accents(narrow))), '[^a-z0-9\p{Hangul}]', '', 'g') AS folded
FROM narrowed

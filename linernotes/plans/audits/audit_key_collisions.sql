WITH mentions(entity, natural_key, spelling, line_no, credit_no) AS (
    SELECT 'artist', name_key, artist_name, line_no, credit_no FROM split_artist_credits
    UNION ALL SELECT 'album', album_key, album_name, line_no, 0 FROM feed_records WHERE album_key IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY entity, natural_key, spelling) AS uses
    FROM mentions JOIN folded_feed_names USING (spelling)
)
SELECT entity, natural_key, bool_and(folded = '') AS empty_fold, count(*) AS mentions,
       count(DISTINCT spelling) AS spellings, first(spelling ORDER BY line_no, credit_no) AS kept_spelling,
       first(spelling ORDER BY uses DESC, spelling) AS commonest_spelling
FROM counted
GROUP BY entity, natural_key
HAVING empty_fold OR spellings > 1

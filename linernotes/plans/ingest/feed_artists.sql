-- Each artist key of the feed with its first credit.
SELECT DISTINCT ON (name_key) * FROM split_artist_credits ORDER BY line_no, credit_no

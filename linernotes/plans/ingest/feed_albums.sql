-- Each album key of the feed with its first record.
SELECT DISTINCT ON (album_key) album_key, album_name, release_date, release_year, line_no
FROM feed_records
WHERE album_key IS NOT NULL
ORDER BY line_no

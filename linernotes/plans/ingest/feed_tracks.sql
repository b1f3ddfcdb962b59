-- Each track of the feed with its last record and its last lyrics.
SELECT * REPLACE (arg_max(lyrics, line_no) OVER same_track AS lyrics), min(line_no) OVER same_track AS first_line_no
FROM feed_records
WINDOW same_track AS (PARTITION BY track_hash)
QUALIFY line_no = max(line_no) OVER same_track

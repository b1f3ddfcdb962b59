-- The text fields of each record without padding, null if nothing is left.
SELECT line_no, explicit_text, popularity,
       nullif(regexp_replace(
           COLUMNS('^(song|album|length_text|release_text|genre|emotion|musical_key|time_signature|lyrics)$'),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "\1"
FROM decode_track_feed

SELECT line_no, credit_no, artist_name, folded AS name_key
FROM credited_names JOIN folded_feed_names ON spelling = artist_name

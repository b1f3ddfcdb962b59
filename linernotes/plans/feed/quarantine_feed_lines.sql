SELECT line_no, file_no, verdict AS reason, raw_line
FROM feed_lines
WHERE verdict IN ('bad_json', 'bad_value')

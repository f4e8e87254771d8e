-- uses: parsed_event_lines
SELECT * EXCLUDE (line_id) FROM parsed_event_lines

SELECT line_id, batch_id, article_key, serial_key, location, is_review, is_missing_location,
       is_duplicate, severity
FROM $checked_lines

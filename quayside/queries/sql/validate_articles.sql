SELECT line_id, batch_id, article_code, substituted, article_check FROM $checked_lines

SELECT l.line_id, l.batch_id, article_key, serial_key, e.batch_id AS previous_batch_id,
       e.line_id AS previous_line_id, (l.landed_at::DATE - e.landed_at::DATE)::INT AS days_between,
       l.mission_prefix <> e.mission_prefix AS mission_changed
FROM $current_checked_lines l JOIN $current_checked_lines e USING (article_key, serial_key)
WHERE article_key <> '' AND serial_key <> ''
  AND (e.landed_at, e.batch_id) < (l.landed_at, l.batch_id)
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY e.landed_at DESC, e.batch_id DESC,
                           e.line_id DESC) = 1

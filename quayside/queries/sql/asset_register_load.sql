SELECT article_key, serial_key, line_id, batch_id, location, project_code,
       landed_at AS registered_at,
       count(*) OVER (PARTITION BY article_key, serial_key) - 1 AS n_blocked
FROM $current_checked_lines
WHERE article_key <> ''
QUALIFY row_number() OVER (PARTITION BY article_key, serial_key ORDER BY landed_at, batch_id,
                           line_id) = 1

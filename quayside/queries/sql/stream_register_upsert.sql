SELECT article_key, serial_key, line_id, location, project_code, ship_date,
       count(*) OVER (PARTITION BY article_key, serial_key) AS n_lines
FROM $checked_lines JOIN $typed_cells USING (line_id)
WHERE article_key <> '' AND serial_key <> ''
QUALIFY row_number() OVER (PARTITION BY article_key, serial_key ORDER BY ship_date DESC NULLS LAST,
                           line_id DESC) = 1

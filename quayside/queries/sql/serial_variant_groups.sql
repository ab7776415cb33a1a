SELECT batch_id, article_key,
       ltrim(regexp_replace(serial_key, '[-./' || $space || ']', '', 'g'), '0') AS loose_serial,
       count(*) AS n_lines, count(DISTINCT serial_key) AS n_variants, min(line_id) AS first_line_id,
       first(serial_key ORDER BY length(serial_key) DESC, serial_key) AS fullest_serial
FROM $checked_lines
WHERE article_key <> '' AND loose_serial <> ''
GROUP BY 1, 2, 3
HAVING n_variants > 1

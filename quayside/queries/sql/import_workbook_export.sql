SELECT batch_id, file_no, count(DISTINCT line_id) AS n_rows,
       count(*) FILTER (kept <> '') AS n_cells,
       sum(length(kept))::BIGINT AS n_chars,
       nullif(arg_min(kept, line_id) FILTER (column_name = 'Serial number'), '') AS first_serial,
       nullif(arg_max(kept, line_id) FILTER (column_name = 'Serial number'), '') AS last_serial
FROM (SELECT *, regexp_replace(cell, $not_xml, '', 'g') AS kept,
             ((dense_rank() OVER (PARTITION BY batch_id ORDER BY line_id) - 1) // 1048575 + 1)::INT
                 AS file_no
      FROM $import_cells)
GROUP BY batch_id, file_no

SELECT line_id, (n_before // 1048575 + 1)::INT AS file_no, n_before % 1048575 + 2 AS sheet_row
FROM (SELECT line_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_id) - 1 AS n_before
      FROM $checked_lines)

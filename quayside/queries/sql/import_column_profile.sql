SELECT batch_id, column_name, max(length(cell))::INT AS max_length,
       count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (length(cell) > 50) AS n_long,
       least(50, greatest(10, greatest(max_length, length(column_name)) + 2))::INT AS width
FROM $import_cells
GROUP BY batch_id, column_name

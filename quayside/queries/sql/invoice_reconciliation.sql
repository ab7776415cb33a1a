SELECT trim(fct_no_facture, $space) AS invoice_number, count(*) AS n_lines,
       count(*) FILTER (keep_reasons = '') AS n_imported,
       count(*) FILTER (line_value IS NULL) AS n_unvalued,
       coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS total_value,
       coalesce(sum(line_value) FILTER (keep_reasons = ''), 0)::DECIMAL(38, 2) AS imported_value,
       count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT nullif(trim(fct_cli_code_fac, $space), '')) AS n_customers,
       n_batches > 1 OR n_customers > 1 AS is_inconsistent
FROM $screened_lines JOIN $current_batches USING (batch_id) JOIN $typed_cells USING (line_id)
WHERE invoice_number <> ''
GROUP BY invoice_number

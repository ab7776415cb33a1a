SELECT batch_id, n_total AS n_lines, n_imported, n_review, n_missing_location, n_duplicate, n_clean
FROM $batch_counts
WHERE n_total > 0

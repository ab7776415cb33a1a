SELECT batch_id, feed, date_tag, week_tag,
       CASE WHEN n_data_rows = 0 THEN 'empty_extract' WHEN n_imported = 0 THEN 'nothing_to_import'
            ELSE 'completed' END AS outcome,
       CASE outcome WHEN 'empty_extract' THEN 0 WHEN 'completed' THEN n_imported ELSE n_total END
           AS total_rows,
       if(outcome = 'completed', n_clean, NULL) AS n_clean,
       if(outcome = 'completed', n_review, NULL) AS n_review,
       if(outcome = 'completed', n_missing_location, NULL) AS n_missing_location,
       if(outcome = 'completed', n_duplicate, NULL) AS n_duplicate
FROM $deliveries JOIN $batch_counts USING (batch_id)

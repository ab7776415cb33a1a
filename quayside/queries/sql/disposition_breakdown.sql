SELECT batch_id, n_total, n_imported, n_kit_deployed, n_kit_not_deployed, n_not_deployed,
       n_total - n_imported AS n_excluded, n_substituted, n_imported - n_review AS n_checked,
       n_review, n_imported - n_clean AS n_flagged
FROM extract_batches JOIN $batch_counts USING (batch_id)

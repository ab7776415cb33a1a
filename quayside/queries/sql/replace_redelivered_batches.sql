SELECT feed, date_tag, batch_id, n_deliveries, count(line_id) AS n_stored,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM $current_batches LEFT JOIN (FROM $screened_lines WHERE keep_reasons = '') USING (batch_id)
GROUP BY ALL

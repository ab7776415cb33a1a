-- Every count of every batch that is listed or has lines.
SELECT batch_id, count(s.line_id) AS n_total,
       count(*) FILTER (has_data) AS n_data_rows,
       count(c.line_id) AS n_imported,
       count(*) FILTER (s.keep_reasons = 'NOT ASSET') AS n_kit_deployed,
       count(*) FILTER (s.keep_reasons LIKE 'NOT ASSET; %') AS n_kit_not_deployed,
       count(*) FILTER (s.keep_reasons LIKE 'NOT DEPLOYED%') AS n_not_deployed,
       count(*) FILTER (substituted) AS n_substituted,
       count(*) FILTER (is_review) AS n_review,
       count(*) FILTER (is_missing_location) AS n_missing_location,
       count(*) FILTER (is_duplicate) AS n_duplicate,
       count(*) FILTER (severity = 'clean') AS n_clean
FROM extract_batches
FULL JOIN (SELECT *, trim(concat($cells), $space) <> '' AS has_data
           FROM $screened_lines) s USING (batch_id)
LEFT JOIN (SELECT * EXCLUDE (batch_id) FROM $checked_lines) c ON c.line_id = s.line_id
GROUP BY batch_id

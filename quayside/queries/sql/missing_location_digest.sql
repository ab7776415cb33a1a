SELECT batch_id, subject AS mission_prefix, group_no, n_rows, n_values AS n_codes,
       shown AS mission_codes
FROM $distinct_value_digests
WHERE issue = 'missing_location'

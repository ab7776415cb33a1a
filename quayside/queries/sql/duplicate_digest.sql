SELECT batch_id, subject AS article_code, group_no, n_rows, n_values AS n_serials, shown AS serials
FROM $distinct_value_digests
WHERE issue = 'duplicate'

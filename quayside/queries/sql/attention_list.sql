WITH items (batch_id, priority, section, item_no, subject, n_rows, detail) AS (
    SELECT batch_id, 1, 'kits', item_no, article_code, 1, message FROM $kit_worklist
    UNION ALL SELECT batch_id, 2, 'review', group_no, article_code, n_rows, serials
              FROM $review_digest
    UNION ALL SELECT batch_id, 3, 'missing_location', group_no, mission_prefix, n_rows,
                     mission_codes
              FROM $missing_location_digest
    UNION ALL SELECT batch_id, 4, 'duplicate', group_no, article_code, n_rows, serials
              FROM $duplicate_digest
)
SELECT batch_id, (dense_rank() OVER (PARTITION BY batch_id ORDER BY priority))::INT AS section_no,
       item_no, section, subject, n_rows, detail,
       (sum(n_rows) OVER (PARTITION BY batch_id, section))::BIGINT AS section_rows,
       count(*) OVER (PARTITION BY batch_id, section) AS section_items
FROM items

WITH shaped AS (
    SELECT *, CASE WHEN (doc ->> 'outcome') IN ('empty_extract', 'nothing_to_import')
               THEN doc ->> 'outcome'
                   WHEN doc IS NOT NULL THEN 'completed' END AS outcome,
           json_keys(doc) AS present,
           CASE outcome
               WHEN 'empty_extract' THEN ['week_tag', 'date_tag', 'a3_path']
               WHEN 'nothing_to_import'
                   THEN ['week_tag', 'date_tag', 'output_dir', 'total_rows', 'a5b_path', 'a4_path']
               WHEN 'completed'
                   THEN ['week_tag', 'date_tag', 'output_dir', 'total_rows', 'n_clean', 'n_review',
                         'n_missing_location', 'n_duplicate', 'review_rows_summary',
                         'missing_location_summary', 'duplicate_summary', 'a6_path']
           END AS required
    FROM $manifest_documents
), compared AS (
    SELECT *, [name FOR name IN required IF name NOT IN present] AS absent_keys FROM shaped
)
SELECT manifest_id, feed,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN absent_keys = [] THEN 'valid'
            ELSE 'incomplete' END AS status,
       outcome, if(status = 'valid', '', array_to_string(absent_keys, ',')) AS missing_keys,
       if(json_type(doc, 'week_tag') = 'VARCHAR', doc ->> 'week_tag', NULL) AS week_tag,
       if(json_type(doc, 'date_tag') = 'VARCHAR', doc ->> 'date_tag', NULL) AS date_tag,
       if(json_type(doc, 'total_rows') LIKE '%BIGINT', try_cast(doc ->> 'total_rows' AS BIGINT),
          NULL) AS total_rows,
       if(json_type(doc, 'n_clean') LIKE '%BIGINT', try_cast(doc ->> 'n_clean' AS BIGINT), NULL)
           AS n_clean
FROM compared

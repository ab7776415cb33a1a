SELECT feed, date_tag, manifest_id, count(*) OVER (PARTITION BY feed, date_tag) AS n_manifests,
       outcome,
       CASE WHEN outcome = 'empty_extract' THEN 'action_needed'
            WHEN outcome = 'completed' AND list_bool_or([
                json_type(doc, name) LIKE '%BIGINT' AND try_cast(doc ->> name AS BIGINT) > 0
                FOR name IN ['n_review', 'n_missing_location', 'n_duplicate']]) THEN 'review_needed'
            ELSE 'info' END AS alert_level
FROM $manifest_validation JOIN $manifest_documents USING (manifest_id, feed)
WHERE status = 'valid' AND date_tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, date_tag ORDER BY modified_at DESC,
                           manifest_id DESC) = 1

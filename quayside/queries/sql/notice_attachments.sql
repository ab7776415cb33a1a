WITH texts AS (
    SELECT manifest_id, feed, outcome, date_tag,
           map_from_entries([
               (name, if(json_type(doc, name) = 'VARCHAR', doc ->> name, NULL))
               FOR name IN ['output_dir', 'a3_path', 'a4_path', 'a5b_path', 'a6_path']
           ]) AS text
    FROM $manifest_validation JOIN $manifest_documents USING (manifest_id, feed)
    WHERE status = 'valid'
), wanted AS (
    SELECT manifest_id, attachment_no, feed, stage,
           if(outcome = 'completed' AND stage <> 'A6',
              text['output_dir'] || '/' || stage || '_EXTRACTION_' || feed || '_' || date_tag
                  || '.xlsx',
              text[lower(stage) || '_path']) AS path
    FROM texts
    JOIN (VALUES ('completed', 1, 'A6'), ('completed', 2, 'A4'), ('completed', 3, 'A5B'),
                 ('nothing_to_import', 1, 'A4'), ('nothing_to_import', 2, 'A5B'),
                 ('empty_extract', 1, 'A3')) AS stages (outcome, attachment_no, stage)
        USING (outcome)
), stored AS (
    SELECT concat_ws('/', feed, area, folder, file_name) AS path, entry_id, size_bytes
    FROM file_listing
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, entry_id DESC) = 1
)
SELECT wanted.*, entry_id, size_bytes,
       CASE WHEN entry_id IS NULL THEN 'missing' WHEN size_bytes > 20971520 THEN 'too_large'
            ELSE 'attached' END AS status
FROM wanted LEFT JOIN stored USING (path)

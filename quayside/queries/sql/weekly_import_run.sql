WITH codes AS (
    SELECT trim(article_code, $space) FROM $refresh_article_catalog
    WHERE article_code NOT IN $markers
    UNION SELECT code FROM $catalog_keys WHERE NOT EXISTS (FROM $refresh_article_catalog)
), transit_in AS (
    FROM $refresh_location_tables WHERE sheet = 'transit_in'
), located AS (
    SELECT upper(regexp_extract(location_path, '/([A-Za-z]{2})[0-9]', 1)) FROM transit_in
    UNION SELECT mission_prefix FROM $location_prefix_map WHERE NOT EXISTS (FROM transit_in)
), counted AS (
    SELECT file_id, count(i.row_no) AS n_rows, count(a.row_no) AS n_imported,
           count(a.row_no) FILTER ((trim(article_code, $space) IN (FROM codes)) IS NOT TRUE)
               AS n_review,
           count(a.row_no) FILTER (mission_prefix NOT IN (FROM located)) AS n_missing_location,
           count(*) FILTER (is_duplicate) AS n_duplicate
    FROM inbox_files LEFT JOIN $ingest_extracts i USING (file_id)
    LEFT JOIN $accepted_landed_lines a USING (file_id, row_no)
    GROUP BY file_id
), decided AS (
    SELECT feed, file_name, file_id,
           CASE WHEN status <> 'ready' THEN status
                WHEN verdict IS NULL OR verdict = 'no_header' THEN 'failed'
                WHEN verdict = 'empty' THEN 'empty_extract'
                WHEN verdict = 'cannot_screen' THEN 'failed'
                WHEN n_imported = 0 THEN 'nothing_to_import'
                WHEN verdict = 'cannot_export' THEN 'failed'
                ELSE 'completed' END AS outcome
    FROM $fetch_weekly_extract LEFT JOIN $extract_file_audit USING (file_id)
    LEFT JOIN counted USING (file_id)
)
SELECT feed, file_name, outcome, counted.* EXCLUDE (file_id)
FROM decided
LEFT JOIN counted ON counted.file_id = decided.file_id
  AND outcome NOT IN ('not_ready', 'error', 'failed')

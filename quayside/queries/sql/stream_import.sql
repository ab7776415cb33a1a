SELECT file_id, l.row_no, week_tag, article_code, coalesce(location_path, '') AS location,
       pcl_no_serie_lot AS serial_number, left(trim(pct_cli_code_liv, $space), 5) AS project_code,
       coalesce(replace(trim(prix_vente_unit, $space), ',', '.'), '') AS price,
       CASE WHEN is_duplicate THEN 'duplicate' WHEN location_path IS NULL THEN 'missing_location'
            WHEN trim(article_code, $space) IN (FROM $catalog_keys) THEN 'clean'
            ELSE 'review' END AS severity
FROM $accepted_landed_lines l
JOIN $extract_file_audit USING (file_id)
JOIN $name_tags ON file_name = source_file
LEFT JOIN $location_prefix_map USING (mission_prefix)
WHERE verdict IN ('ok', 'warning')

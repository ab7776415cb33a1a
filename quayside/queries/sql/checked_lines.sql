WITH translated AS (
    SELECT l.*, coalesce(target, fcl_art_code) AS article_code, target IS NOT NULL AS substituted,
           coalesce(location_path, '') AS location
    FROM $screened_lines l
    LEFT JOIN $substitution_map ON article = trim(fcl_art_code, $space)
    LEFT JOIN $location_prefix_map p ON p.mission_prefix = l.mission_prefix
    WHERE keep_reasons = ''
), keyed AS (
    SELECT *, (trim(article_code, $space) IN (FROM $catalog_keys)) IS NOT TRUE AS is_review,
           upper(trim(coalesce(article_code, ''), $space)) AS article_key,
           upper(trim(coalesce(pcl_no_serie_lot, ''), $space)) AS serial_key
    FROM translated
)
SELECT *, left(trim(pct_cli_code_liv, $space), 5) AS project_code,
       if(is_review, 'Review', 'Checked') AS article_check,
       location = '' AS is_missing_location,
       article_key <> '' AND count(*) OVER (PARTITION BY batch_id, article_key, serial_key) > 1
           AS is_duplicate,
       CASE WHEN is_duplicate THEN 'duplicate' WHEN is_missing_location THEN 'missing_location'
            WHEN is_review THEN 'review' ELSE 'clean' END AS severity
FROM keyed

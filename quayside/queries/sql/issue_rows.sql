WITH raised AS (
    SELECT *, 'review' AS issue FROM $checked_lines WHERE is_review
    UNION ALL SELECT *, 'missing_location' FROM $checked_lines WHERE is_missing_location
    UNION ALL SELECT *, 'duplicate' FROM $checked_lines WHERE is_duplicate
)
SELECT line_id, issue, batch_id,
       row_number() OVER (PARTITION BY batch_id, issue ORDER BY line_id) AS issue_no,
       coalesce(article_code, '') AS article_code,
       coalesce(if(issue = 'missing_location', pct_cli_code_liv, pcl_no_serie_lot), '') AS detail,
       if(issue = 'missing_location', mission_prefix, NULL) AS mission_prefix,
       concat('Article Code ''', article_code, CASE issue
           WHEN 'review' THEN printf(''' (Serial ''%s'') is not in the catalog', detail)
           WHEN 'duplicate' THEN printf(''' (Serial ''%s'') is repeated within the batch', detail)
           ELSE printf(''' (Project Code ''%s'') has no location for prefix ''%s''', detail,
                       mission_prefix)
       END) AS message
FROM raised

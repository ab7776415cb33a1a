WITH fresh AS (
    SELECT trim(article_code, $space) FROM $refresh_article_catalog
    WHERE article_code NOT IN $markers
), rechecked AS (
    SELECT batch_id, line_id, trim(article_code, $space) AS code, article_check AS old_check,
           if(code IN (FROM fresh), 'Checked', 'Review') AS new_check
    FROM $checked_lines
    WHERE EXISTS (FROM $refresh_article_catalog)
)
SELECT batch_id, code AS article_code, old_check, new_check, count(*) AS n_lines,
       min(line_id) AS first_line_id
FROM rechecked
WHERE old_check <> new_check
GROUP BY ALL

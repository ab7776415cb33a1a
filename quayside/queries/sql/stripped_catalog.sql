FROM (SELECT nullif(trim(COLUMNS(*), $space), '') FROM $clean_catalog)
WHERE article_code IS NOT NULL

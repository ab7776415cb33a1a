SELECT DISTINCT trim(article_code, $space) AS code FROM $clean_catalog
WHERE article_code IS NOT NULL

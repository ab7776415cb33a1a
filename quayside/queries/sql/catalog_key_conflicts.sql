SELECT upper(article_code) AS code_key, count(*) AS n_rows,
       count(DISTINCT article_code) AS n_spellings,
       count(DISTINCT article_description) AS n_descriptions,
       count(DISTINCT category) AS n_categories,
       CASE WHEN n_spellings > 1 THEN 'case_variant'
            WHEN n_descriptions > 1 OR n_categories > 1 THEN 'attributes'
            ELSE 'repeat' END AS conflict_type
FROM $stripped_catalog
GROUP BY code_key
HAVING count(*) > 1

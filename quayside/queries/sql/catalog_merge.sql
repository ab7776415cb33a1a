WITH both_sides AS (
    SELECT is_fresh, CASE WHEN COLUMNS(* EXCLUDE (is_fresh)) NOT IN $markers
               THEN COLUMNS(* EXCLUDE (is_fresh)) END
    FROM (SELECT false AS is_fresh, * FROM article_catalog
          UNION ALL
          SELECT true, article_code, article_description, source_type, category
          FROM $refresh_article_catalog)
), standing AS (
    SELECT is_fresh, trim(article_code, $space) AS code,
           [article_description, source_type, category] AS state
    FROM both_sides
    WHERE code <> ''
    QUALIFY row_number() OVER (
        PARTITION BY is_fresh, code
        ORDER BY article_description NULLS LAST, source_type NULLS LAST, category NULLS LAST) = 1
)
SELECT code AS article_code,
       CASE WHEN NOT EXISTS (FROM standing WHERE is_fresh) THEN 'unchanged'
            WHEN s.state IS NULL THEN 'added' WHEN f.state IS NULL THEN 'removed'
            WHEN s.state IS DISTINCT FROM f.state THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       coalesce(f.state, s.state)[1] AS article_description,
       coalesce(f.state, s.state)[2] AS source_type,
       coalesce(f.state, s.state)[3] AS category
FROM (FROM standing WHERE NOT is_fresh) s FULL JOIN (FROM standing WHERE is_fresh) f USING (code)

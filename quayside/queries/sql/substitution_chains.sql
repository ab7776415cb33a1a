WITH RECURSIVE walks (origin, code, visited) AS (
    SELECT article, article, [article] FROM $substitution_map
    UNION ALL
    SELECT origin, target, list_append(visited, target)
    FROM walks JOIN $substitution_map ON article = code
    WHERE NOT list_contains(visited, target)
), ends AS (
    SELECT origin, code, (len(visited) - 1)::INT AS n_hops
    FROM walks
    WHERE code NOT IN (SELECT article FROM $substitution_map WHERE article <> target)
)
SELECT article, target AS first_target, code AS final_code, n_hops,
       CASE WHEN code IS NULL THEN 'cycle' WHEN n_hops <= 1 THEN 'direct'
            ELSE 'chained' END AS status,
       if(code IS NULL, NULL, code IN (FROM $catalog_keys)) AS final_in_catalog
FROM $substitution_map LEFT JOIN ends ON origin = article

WITH RECURSIVE links (one, other) AS (
    SELECT unnest([article, target]), unnest([target, article])
    FROM $substitution_entries
    WHERE article <> '' AND target <> ''
), reach (article_code, reached) AS (
    SELECT one, one FROM links
    UNION
    SELECT article_code, other FROM reach JOIN links ON one = reached
)
SELECT article_code, min(reached) AS group_code, count(DISTINCT reached) AS group_size,
       count(DISTINCT reached) FILTER (reached IN (FROM $catalog_keys)) AS n_in_catalog
FROM reach
GROUP BY article_code

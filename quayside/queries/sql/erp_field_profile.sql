WITH records AS (
    SELECT company_id, model, pull_id, unnest(records) AS record FROM $counted_pages
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record))) AS field
    FROM records WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(record, '$$."' || field || '"')) AS kind FROM fields
)
SELECT model, field,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('boolean', 'array', 'object', 'null') THEN kind
            ELSE 'number' END AS json_type,
       count(*) AS n_records, count(DISTINCT (company_id, pull_id)) AS n_pulls,
       model = 'product' AND field IN ('id', 'default_code', 'name', 'source_type', 'categ_id')
           OR model = 'location' AND field IN ('id', 'name', 'complete_name', 'usage')
           AS is_declared
FROM typed
GROUP BY ALL

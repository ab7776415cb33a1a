WITH unpacked AS (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM $counted_pages
)
SELECT company_id, model, pull_id,
       row_number() OVER (PARTITION BY company_id, model, pull_id ORDER BY page_offset, place)
           AS position,
       if(json_type(record, '$$.id') LIKE '%BIGINT', try_cast(record ->> '$$.id' AS BIGINT), NULL)
           AS id,
       map_from_entries([
           (name, if(json_type(record, '$$.' || name) = 'VARCHAR', record ->> ('$$.' || name),
                     NULL))
           FOR name IN ['default_code', 'name', 'source_type', 'categ_id', 'complete_name', 'usage']
       ]) AS texts
FROM unpacked

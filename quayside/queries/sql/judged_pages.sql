-- A bad page has neither records nor a length.
SELECT page_id, company_id, model, pull_id, page_offset, fetched_at,
       coalesce(json_type(doc) = 'OBJECT' AND 'error' NOT IN json_keys(doc)
                AND json_type(doc, '$$.result.records') = 'ARRAY', false) AS is_good,
       if(is_good, json_extract(doc, '$$.result.records[*]'), []) AS records,
       if(is_good AND json_type(doc, '$$.result.length') LIKE '%BIGINT',
          try_cast(doc ->> '$$.result.length' AS BIGINT), NULL) AS stated_length
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM erp_pages)

SELECT feed, date_tag, count(*) AS n_files, max(modified_at) AS last_modified_at,
       CASE WHEN bool_or(stage LIKE '%META') THEN 'done'
            WHEN list(stage) @> ['A5', 'A5B'] THEN 'export'
            WHEN list(stage) @> ['A4'] THEN 'validate'
            WHEN list(stage) @> ['A3'] THEN 'screen'
            WHEN list(stage) @> ['source'] THEN 'ingest'
            ELSE 'fetch' END AS next_step,
       CASE last(stage ORDER BY modified_at, entry_id) FILTER (stage LIKE '%META')
            WHEN 'A3_META' THEN 'empty_extract' WHEN 'A5_META' THEN 'nothing_to_import'
            WHEN 'A6_META' THEN 'completed' END AS outcome
FROM $staged_files
WHERE stage IS NOT NULL AND date_tag IS NOT NULL AND size_bytes <> 0
GROUP BY feed, date_tag

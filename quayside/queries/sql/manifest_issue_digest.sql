WITH lists AS (
    SELECT manifest_id, unnest(['review', 'missing_location', 'duplicate']) AS issue,
           unnest([json_extract(doc, '$$.review_rows_summary[*]'),
                   json_extract(doc, '$$.missing_location_summary[*]'),
                   json_extract(doc, '$$.duplicate_summary[*]')]) AS entries
    FROM $manifest_documents JOIN $manifest_validation USING (manifest_id)
    WHERE status = 'valid' AND outcome = 'completed'
), entries AS (
    SELECT manifest_id, issue, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM lists
), matched AS (
    SELECT *, string_split(nullif(regexp_extract(entry ->> '$$', if(issue = 'missing_location',
               'Article Code ''[^'']*'' \(Project Code ''[^'']*''\).*?prefix ''[^'']*''',
               'Article Code ''[^'']*'' \(Serial ''[^'']*''\)')), ''), '''') AS parts
    FROM entries
    WHERE json_type(entry) = 'VARCHAR'
)
SELECT manifest_id, issue, min(place)::INT AS first_position,
       if(issue = 'missing_location', parts[-2], parts[2]) AS subject, count(*) AS n_rows,
       count(DISTINCT parts[4]) FILTER (trim(parts[4], $space) <> '') AS n_values
FROM matched
GROUP BY ALL

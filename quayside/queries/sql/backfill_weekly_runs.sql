WITH runs AS (
    SELECT DISTINCT least(date_trunc('week', landed_on)::DATE + 6, DATE '2027-01-07') AS run_date
    FROM (SELECT make_timestamp(epoch_us(modified_at))::DATE AS landed_on FROM inbox_files)
    WHERE landed_on <= DATE '2027-01-07'
), pages AS (
    FROM runs JOIN $judged_pages ON make_timestamp(epoch_us(fetched_at))::DATE <= run_date
    QUALIFY page_id = max(page_id) OVER (
        PARTITION BY run_date, company_id, model, pull_id, page_offset
    )
), in_force AS (
    SELECT run_date, company_id, model, max(pull_id) AS pull_id
    FROM (SELECT run_date, company_id, model, pull_id FROM pages GROUP BY ALL
          HAVING bool_and(is_good) AND sum(len(records)) >= coalesce(max(stated_length), 0))
    GROUP BY ALL
), records AS (
    SELECT run_date, model, if(model = 'product', 'default_code', 'complete_name') AS field,
           if(json_type(record, field) = 'VARCHAR', record ->> field, NULL) AS text
    FROM (SELECT run_date, model, unnest(records) AS record FROM pages NATURAL JOIN in_force)
    WHERE model = 'product'
       OR model = 'location' AND ends_with(text, 'VL_Transit_IN') AND text ILIKE '%coordination%'
), lists AS (
    SELECT run_date, count(*) FILTER (model = 'product') > 0 AS fresh_catalog,
           count(*) FILTER (model = 'location') > 0 AS fresh_locations
    FROM runs LEFT JOIN records USING (run_date) GROUP BY run_date
), codes AS (
    SELECT run_date, trim(text, $space) AS code
    FROM records WHERE model = 'product' AND text NOT IN $markers
    UNION SELECT run_date, code FROM lists, $catalog_keys WHERE NOT fresh_catalog
), located AS (
    SELECT run_date, upper(regexp_extract(text, '/([A-Za-z]{2})[0-9]', 1)) AS prefix
    FROM records WHERE model = 'location'
    UNION SELECT run_date, mission_prefix FROM lists, $location_prefix_map WHERE NOT fresh_locations
), fetched AS (
    SELECT run_date, feed, if(is_extract, file_id, NULL) AS file_id,
           if(is_extract, file_name, NULL) AS file_name,
           CASE WHEN NOT is_extract THEN 'not_ready' WHEN name_date IS NULL THEN 'error'
                WHEN yearweek(name_date) = yearweek(run_date) THEN 'ready'
                ELSE 'not_ready' END AS status
    FROM inbox_files f JOIN $name_tags USING (file_name)
    JOIN runs ON make_timestamp(epoch_us(modified_at))::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, feed ORDER BY is_extract DESC, f.file_name DESC, f.file_id DESC
    ) = 1
), counted AS (
    SELECT f.run_date, file_id, count(i.row_no) AS n_rows, count(a.row_no) AS n_imported,
           count(a.row_no) FILTER (code IS NULL) AS n_review,
           count(a.row_no) FILTER (prefix IS NULL) AS n_missing_location,
           count(*) FILTER (is_duplicate) AS n_duplicate
    FROM fetched f LEFT JOIN $ingest_extracts i USING (file_id)
    LEFT JOIN $accepted_landed_lines a USING (file_id, row_no)
    LEFT JOIN codes ON codes.run_date = f.run_date AND code = trim(article_code, $space)
    LEFT JOIN located ON located.run_date = f.run_date AND prefix = mission_prefix
    GROUP BY ALL
), decided AS (
    SELECT run_date, feed, file_name, file_id,
           CASE WHEN status <> 'ready' THEN status
                WHEN verdict IS NULL OR verdict = 'no_header' THEN 'failed'
                WHEN verdict = 'empty' THEN 'empty_extract'
                WHEN verdict = 'cannot_screen' THEN 'failed'
                WHEN n_imported = 0 THEN 'nothing_to_import'
                WHEN verdict = 'cannot_export' THEN 'failed'
                ELSE 'completed' END AS outcome
    FROM fetched LEFT JOIN $extract_file_audit USING (file_id)
    LEFT JOIN counted USING (run_date, file_id)
)
SELECT d.run_date, feed,
       printf('Y%02dW%02d', isoyear(d.run_date - 7) % 100, week(d.run_date - 7)) AS week_tag,
       file_name, outcome, c.* EXCLUDE (run_date, file_id), fresh_catalog, fresh_locations,
       (outcome IN ('error', 'failed'))::INTEGER AS exit_code
FROM decided d JOIN lists USING (run_date)
LEFT JOIN counted c ON c.run_date = d.run_date AND c.file_id = d.file_id
  AND outcome NOT IN ('not_ready', 'error', 'failed')

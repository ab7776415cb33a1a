WITH current_locations AS (
    SELECT company_id, position, texts
    FROM $pulled_records JOIN $erp_pull_audit USING (company_id, model, pull_id)
    WHERE is_current AND model = 'location'
), sheet_rows AS (
    SELECT company_id, position, 'Articles' AS sheet, article_code AS label,
           [article_code, article_description, source_type, category] AS cells
    FROM $refresh_article_catalog
    UNION ALL
    SELECT company_id, position,
           CASE sheet WHEN 'all' THEN 'All' WHEN 'deployed' THEN 'Deployed' ELSE 'Transit In' END
               || ' Locations',
           location_path,
           CASE sheet
               WHEN 'all' THEN [location_id::VARCHAR, texts['name'], location_path, texts['usage']]
               WHEN 'deployed' THEN [location_path, location_type, mission_code]
               ELSE [location_path, location_path]
           END
    FROM $refresh_location_tables JOIN current_locations USING (company_id, position)
    UNION ALL  -- A location workbook has these two sheets even when they have no rows.
    SELECT company_id, position, unnest(['Transit In Locations', 'Deployed Locations']), NULL, NULL
    FROM current_locations
), measured AS (
    SELECT *, regexp_replace(coalesce(label, ''), $not_xml, '', 'g') AS shown,
           [length(regexp_replace(coalesce(cell, ''), $not_xml, '', 'g')) FOR cell IN cells]
               AS lengths
    FROM sheet_rows
)
SELECT company_id, ((position - 1) // 1048575 + 1)::INT AS file_no, sheet, count(cells) AS n_rows,
       coalesce(sum(len([n FOR n IN lengths IF n > 0])), 0)::BIGINT AS n_cells,
       coalesce(sum(list_sum(lengths)), 0)::BIGINT AS n_chars,
       nullif(arg_min(shown, position) FILTER (cells IS NOT NULL), '') AS first_label,
       nullif(arg_max(shown, position) FILTER (cells IS NOT NULL), '') AS last_label
FROM measured
GROUP BY ALL

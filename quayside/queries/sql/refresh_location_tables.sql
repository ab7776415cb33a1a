WITH locations AS (
    SELECT company_id, position, id AS location_id, texts['complete_name'] AS location_path
    FROM $pulled_records JOIN $erp_pull_audit USING (company_id, model, pull_id)
    WHERE is_current AND model = 'location'
), sites AS (
    SELECT *, 'Transit In' AS location_type,
           upper(left(string_split(location_path, '/')[-2], 2)) AS mission_code
    FROM locations WHERE ends_with(location_path, 'VL_Transit_IN')
    UNION ALL
    SELECT *, 'Coordination', upper(left(string_split(location_path, '/')[-1], 2))
    FROM locations WHERE ends_with(location_path, 'Coordination')
)
SELECT 'deployed' AS sheet, * FROM sites WHERE mission_code IN (FROM $allowed_prefixes)
UNION ALL SELECT 'all', *, NULL, NULL FROM locations
UNION ALL SELECT 'transit_in', *, NULL, NULL FROM locations
          WHERE ends_with(location_path, 'VL_Transit_IN') AND location_path ILIKE '%coordination%'

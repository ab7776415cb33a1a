WITH prefixes AS (
    FROM $allowed_prefixes
    UNION SELECT mission_prefix FROM $location_prefix_map
    UNION SELECT mission_prefix FROM $screened_lines WHERE mission_prefix <> ''
), facts AS (
    SELECT mission_prefix, mission_prefix IN (FROM $allowed_prefixes) AS is_allowed,
           mission_prefix IN (SELECT mission_prefix FROM $location_prefix_map) AS has_location,
           count(line_id) AS n_lines,
           count(*) FILTER (keep_reasons NOT LIKE 'NOT ASSET%'
                              AND trim(fct_cli_code_fac, $space) = 'ES001MES')
               AS n_eligible,
           (SELECT count(*) FROM stock_locations
            WHERE ends_with(complete_name, 'VL_Transit_IN')
              AND upper(left(string_split(complete_name, '/')[-2], 2)) = prefixes.mission_prefix)
                  AS n_transit_sites
    FROM prefixes LEFT JOIN $screened_lines USING (mission_prefix)
    GROUP BY mission_prefix
)
SELECT *, CASE WHEN NOT is_allowed AND n_eligible > 0 THEN 'not_allowed'
               WHEN is_allowed AND NOT has_location THEN 'no_location'
               WHEN n_lines = 0 THEN 'unused' ELSE 'none' END AS gap
FROM facts

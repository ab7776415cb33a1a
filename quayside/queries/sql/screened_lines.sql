SELECT *,
       coalesce(left(trim(fcl_art_code, $space), 4), '') AS family,
       upper(left(trim(pct_cli_code_liv, $space), 2)) AS mission_prefix,
       concat_ws('; ',
           CASE WHEN left(family, 1) IN ('K', 'k') THEN 'NOT ASSET' END,
           CASE WHEN trim(fct_cli_code_fac, $space) IS DISTINCT FROM 'ES001MES'
               THEN 'NOT DEPLOYED' END,
           CASE WHEN (mission_prefix IN (FROM $allowed_prefixes)) IS NOT TRUE
               THEN 'NOT DEPLOYED' END
       ) AS keep_reasons
FROM $conformed_lines

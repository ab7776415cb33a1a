SELECT line_id, batch_id, keep_reasons, family, fcl_art_code AS article_code,
       pcl_no_serie_lot AS serial_number, fct_cli_code_fac AS customer_code,
       pct_cli_code_liv AS mission_code,
       CASE WHEN keep_reasons = 'NOT ASSET' THEN 'kit'
            WHEN keep_reasons LIKE 'NOT ASSET%' THEN 'kit_not_deployed'
            ELSE 'not_deployed' END AS exclusion_class
FROM $screened_lines
WHERE keep_reasons <> ''

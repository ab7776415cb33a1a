-- The accepted lines of the landed extracts, with all that needs neither catalog nor locations.
SELECT i.*, coalesce(target, fcl_art_code) AS article_code,
       upper(left(trim(pct_cli_code_liv, $space), 2)) AS mission_prefix,
       upper(trim(coalesce(article_code, ''), $space)) AS article_key,
       article_key <> '' AND count(*) OVER (
           PARTITION BY file_id, article_key, upper(trim(coalesce(pcl_no_serie_lot, ''), $space))
       ) > 1 AS is_duplicate
FROM $ingest_extracts i LEFT JOIN $substitution_map ON article = trim(fcl_art_code, $space)
WHERE left(trim(coalesce(fcl_art_code, ''), $space), 1) NOT IN ('K', 'k')
  AND trim(fct_cli_code_fac, $space) = 'ES001MES'
  AND upper(left(trim(pct_cli_code_liv, $space), 2)) IN (FROM $allowed_prefixes)

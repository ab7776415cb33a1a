WITH feeds AS (
    SELECT f.file_id, status = 'ready' AS is_fetched,
           is_fetched AND verdict NOT IN ('no_header', 'cannot_screen') AS is_ingested,
           outcome NOT IN ('not_ready', 'error', 'failed') AS is_screened
    FROM $fetch_weekly_extract f JOIN $weekly_import_run USING (feed)
    LEFT JOIN $extract_file_audit USING (file_id)
), taken AS (
    SELECT file_id FROM feeds WHERE is_ingested
), codes AS (
    SELECT trim(article_code, $space) FROM $refresh_article_catalog
    WHERE article_code NOT IN $markers
    UNION SELECT code FROM $catalog_keys WHERE NOT EXISTS (FROM $refresh_article_catalog)
), lines AS (
    SELECT trim(concat($cells), $space) <> '' AS has_data,
           left(trim(coalesce(fcl_art_code, ''), $space), 1) IN ('K', 'k') AS is_kit,
           (trim(fct_cli_code_fac, $space) = 'ES001MES'
            AND upper(left(trim(pct_cli_code_liv, $space), 2)) IN (FROM $allowed_prefixes))
               IS TRUE AS is_deployed
    FROM $ingest_extracts JOIN taken USING (file_id)
), accepted AS (
    SELECT trim(fcl_art_code, $space) IN (SELECT article FROM $substitution_map) AS substituted,
           (trim(article_code, $space) IN (FROM codes)) IS TRUE AS is_known
    FROM $accepted_landed_lines JOIN taken USING (file_id)
), unusable AS (
    FROM $erp_pull_audit
    QUALIFY pull_id = max(pull_id) OVER (PARTITION BY company_id, model) AND NOT is_current
), counted (step, counts) AS (
    SELECT 'refresh/catalog', MAP {'catalog': count(*)} FROM $refresh_article_catalog
    UNION ALL SELECT 'refresh/catalog', MAP {'unusable_pulls': count(*)}
              FROM unusable WHERE model = 'product'
    UNION ALL SELECT 'refresh/locations', MAP {'unusable_pulls': count(*)}
              FROM unusable WHERE model = 'location'
    UNION ALL SELECT 'refresh/locations', MAP {
                  'all': count(*) FILTER (sheet = 'all'),
                  'transit_in': count(*) FILTER (sheet = 'transit_in'),
                  'deployed': count(*) FILTER (sheet = 'deployed')
              } FROM $refresh_location_tables
    UNION ALL SELECT 'fetch', MAP {'n_feeds': count(*), 'n_ready': count(*) FILTER (is_fetched)}
              FROM feeds
    UNION ALL SELECT 'ingest', MAP {'n_feeds': count(*), 'n_ready': count(*) FILTER (is_ingested)}
              FROM feeds
    UNION ALL SELECT 'screen', MAP {'n_feeds': count(*), 'n_ready': count(*) FILTER (is_screened)}
              FROM feeds
    UNION ALL SELECT 'screen', MAP {
                  'n_rows': count(*),
                  'n_data_rows': count(*) FILTER (has_data),
                  'n_accepted': count(*) FILTER (is_deployed AND NOT is_kit),
                  'n_excluded': count(*) FILTER (is_kit OR NOT is_deployed),
                  'n_not_asset': count(*) FILTER (is_kit),
                  'n_not_deployed': count(*) FILTER (NOT is_deployed)
              } FROM lines
    UNION ALL SELECT 'validate', MAP {
                  'n_rows': count(*),
                  'n_substituted': count(*) FILTER (substituted),
                  'n_checked': count(*) FILTER (is_known),
                  'n_review': count(*) FILTER (NOT is_known)
              } FROM accepted
)
SELECT step, unnest(map_keys(counts)) AS counter, unnest(map_values(counts)) AS n FROM counted

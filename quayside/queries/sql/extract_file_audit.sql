WITH files AS (
    SELECT file_id FROM inbox_files JOIN $name_tags USING (file_name)
    WHERE is_extract AND date_tag IS NOT NULL
), counted AS (
    SELECT file_id, coalesce(any_value(header), []) AS header,
           count(*) FILTER (row_no > 0) AS n_records,
           count(*) FILTER (len(fields) > len(r.header)) AS n_malformed,
           count(*) FILTER (trim(concat($cells), $space) <> '') AS n_data_rows
    FROM files LEFT JOIN $extract_records r USING (file_id)
    LEFT JOIN $ingest_extracts USING (file_id, row_no)
    GROUP BY file_id
)
SELECT file_id,
       coalesce(array_to_string([name FOR name IN $headers IF name NOT IN header], ','), '')
           AS missing_columns,
       coalesce(array_to_string([name FOR name IN header IF name NOT IN $headers], ','), '')
           AS extra_columns,
       n_records, n_malformed, n_data_rows,
       CASE WHEN header = [] THEN 'no_header'
            WHEN n_data_rows = 0 THEN 'empty'
            WHEN NOT header @> ['FCL_ART_CODE', 'FCT_CLI_CODE_FAC', 'PCT_CLI_CODE_LIV']
                THEN 'cannot_screen'
            WHEN NOT header @> ['PCL_NO_SERIE_LOT', 'PCT_REF_CMDE1', 'PRIX_VENTE_UNIT',
                                'FCT_NO_FACTURE']
                THEN 'cannot_export'
            WHEN NOT header @> $headers OR n_malformed > 0 THEN 'warning'
            ELSE 'ok' END AS verdict
FROM counted

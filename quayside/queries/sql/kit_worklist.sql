SELECT line_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_id) AS item_no,
       fcl_art_code AS article_code, pct_cli_code_liv AS mission_code,
       nullif(trim(qte, $space), '') AS quantity,
       concat('Article Code ''', fcl_art_code, ''' - Mission ''', pct_cli_code_liv, '''',
              ' - Qty ' || quantity) AS message
FROM $screened_lines
WHERE keep_reasons = 'NOT ASSET'

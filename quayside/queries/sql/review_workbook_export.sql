WITH translated AS (
    SELECT s.* REPLACE (v.article_code AS fcl_art_code), v.article_check
    FROM $screened_lines s JOIN $validate_articles v USING (line_id)
), staged AS (
    SELECT 'screened' AS stage, * FROM $screened_lines
    UNION ALL BY NAME SELECT 'excluded' AS stage, * FROM $screened_lines WHERE keep_reasons <> ''
    UNION ALL BY NAME SELECT 'accepted' AS stage, * FROM translated
), sheet_rows AS (
    SELECT stage, batch_id, line_id,
           row_number() OVER (PARTITION BY stage, batch_id ORDER BY line_id) AS row_no,
           regexp_replace(coalesce(pcl_no_serie_lot, ''), $not_xml, '', 'g') AS serial,
           [length(regexp_replace(coalesce(cell, ''), $not_xml, '', 'g'))
            FOR cell IN [keep_reasons, family, $cells, article_check]] AS lengths
    FROM staged
)
SELECT stage, batch_id, ((row_no - 1) // 1048575 + 1)::INT AS file_no, count(*) AS n_rows,
       sum(len([n FOR n IN lengths IF n > 0]))::BIGINT AS n_cells,
       sum(list_sum(lengths))::BIGINT AS n_chars,
       nullif(arg_min(serial, line_id), '') AS first_serial,
       nullif(arg_max(serial, line_id), '') AS last_serial
FROM sheet_rows
GROUP BY ALL

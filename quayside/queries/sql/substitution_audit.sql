SELECT *, target IN (FROM $catalog_keys) AS target_in_catalog,
       article IN (FROM $catalog_keys) AS source_in_catalog,
       (SELECT count(*) FROM $screened_lines
        WHERE keep_reasons = '' AND trim(fcl_art_code, $space) = article)
           AS n_lines
FROM (SELECT article, arg_max(target, row_no) AS target, max(row_no) AS row_no, count(*) AS n_rows,
             count(DISTINCT target) AS n_targets
      FROM $substitution_entries
      GROUP BY article)

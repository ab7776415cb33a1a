SELECT line_id, batch_id, fcl_art_code AS supplier_code, article_code,
       pcl_no_serie_lot AS serial_number
FROM $checked_lines
WHERE substituted

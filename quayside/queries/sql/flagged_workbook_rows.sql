SELECT line_id, batch_id, file_no, sheet_row, severity, is_review, is_missing_location,
       is_duplicate, nullif(regexp_replace(article_code, $not_xml, '', 'g'), '') AS article_code,
       nullif(regexp_replace(pcl_no_serie_lot, $not_xml, '', 'g'), '') AS serial_number
FROM $checked_lines JOIN $sheet_places USING (line_id)
WHERE severity <> 'clean'

SELECT file_id, row_no, first_line, start_byte, length(record) AS n_bytes, record
FROM $extract_records
WHERE len(fields) > len(header)

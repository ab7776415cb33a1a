SELECT file_id, min(row_no) AS first_row_no, count(*) AS n_records, min(first_line) AS first_line,
       min(start_byte) AS start_byte,
       coalesce(lead(min(start_byte)) OVER (PARTITION BY file_id ORDER BY min(row_no)), size)
           AS end_byte
FROM $extract_records
JOIN (SELECT file_id, octet_length(content) AS size FROM inbox_files) USING (file_id)
GROUP BY file_id, size, start_byte // 16384

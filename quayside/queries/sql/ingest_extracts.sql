WITH picked AS (
    SELECT *, [if(cell IN $markers, NULL, cell)
               FOR cell IN [fields[list_position(header, name)] FOR name IN $headers]] AS c
    FROM $extract_records
    WHERE row_no > 0 AND len(fields) <= len(header)
)
FROM (SELECT file_id, row_no, file_name, date_tag, c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8],
             c[9],
             c[10], c[11], c[12], c[13], c[14], c[15], c[16], c[17]
      FROM picked) AS named (file_id, row_no, source_file, date_tag, $cells)

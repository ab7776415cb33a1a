-- Every record of every landed extract as a list of fields; the header has row_no 0.
WITH decoded AS (
    SELECT file_id, file_name, date_tag,
           array_to_string([chr(('0x' || byte)::INT)
                            FOR byte IN regexp_extract_all(hex(content), '..')], '')
               AS text
    FROM inbox_files JOIN $name_tags USING (file_name)
    WHERE is_extract AND date_tag IS NOT NULL
), split AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(text || chr(10), '(?:"(?:[^"]|"")*"\r?|[^;\n]*)[;\n]') AS pieces
    FROM decoded
), pieces AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM split
), fields AS (
    SELECT *, regexp_replace(piece, '(;|\r?\n)\z', '') AS written,
           count(*) FILTER (ends_with(piece, chr(10))) OVER earlier AS line_no,
           coalesce(sum(length(piece)) OVER earlier, 0) AS n_bytes_before,
           coalesce(sum(len(string_split(piece, chr(10))) - 1) OVER earlier, 0) AS n_lines_before
    FROM pieces
    WINDOW earlier AS (
        PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), records AS (
    SELECT file_id, file_name, date_tag, line_no,
           list(if(written LIKE '"%"', replace(written[2:-2], '""', '"'), written) ORDER BY place)
               AS fields,
           string_agg(written, ';' ORDER BY place) AS record,
           min(n_bytes_before)::BIGINT AS start_byte, min(n_lines_before)::BIGINT + 1 AS first_line
    FROM fields
    GROUP BY ALL
    HAVING list(written) <> ['']
)
SELECT file_id, file_name, date_tag, row_number() OVER in_file - 1 AS row_no, fields,
       first(fields) OVER in_file AS header, record, start_byte, first_line
FROM records
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)

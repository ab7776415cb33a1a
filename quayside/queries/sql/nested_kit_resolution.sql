WITH RECURSIVE own AS (
    FROM $packed_lines QUALIFY line_id = min(line_id) OVER (PARTITION BY batch_id, code, serial)
), climb (line_id, batch_id, code, serial, passed) AS (
    SELECT line_id, batch_id, kit_code, kit_serial, []::BIGINT[] FROM $packed_lines WHERE is_packed
    UNION ALL
    SELECT climb.line_id, batch_id, kit_code, kit_serial, list_append(passed, own.line_id)
    FROM climb JOIN own USING (batch_id, code, serial)
    WHERE is_packed AND NOT list_contains(passed, own.line_id)
), summit AS (
    SELECT climb.line_id, code AS outer_kit_code, serial AS outer_kit_serial,
           own.line_id AS outer_line_id,
           (len(passed) + 1)::INT AS depth
    FROM climb LEFT JOIN own USING (batch_id, code, serial)
    WHERE is_packed IS NOT TRUE
)
SELECT line_id, batch_id, outer_kit_code, outer_kit_serial, outer_line_id, depth,
       depth IS NULL AS in_cycle
FROM $packed_lines LEFT JOIN summit USING (line_id)
WHERE is_packed

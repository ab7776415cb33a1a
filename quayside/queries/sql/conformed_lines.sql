SELECT line_id, batch_id,
       CASE WHEN COLUMNS(* EXCLUDE (line_id, batch_id)) NOT IN $markers
            THEN COLUMNS(* EXCLUDE (line_id, batch_id)) END
FROM shipment_lines

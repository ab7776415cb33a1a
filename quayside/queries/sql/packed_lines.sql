-- Every line's own code and serial and those of its kit, as they are compared.
SELECT line_id, batch_id, nullif(upper(trim(fcl_art_code, $space)), '') AS code,
       nullif(upper(trim(pcl_no_serie_lot, $space)), '') AS serial,
       nullif(upper(trim(code_kit, $space)), '') AS kit_code,
       nullif(upper(trim(kit_no_serie_lot, $space)), '') AS kit_serial,
       kit_code IS NOT NULL AND kit_serial IS NOT NULL AS is_packed
FROM $conformed_lines
